"""Purchases sent as JSON objects whose fields and types change over time.

Known fields may come as text, read by the rules of the text feed, or as
numbers.  Fields that nobody declared are kept by name in ``extra`` instead
of being lost, so the table's columns stay the same.  A new such field starts
a new version of the stored table; earlier versions stay readable.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import parsing
from cardlake.session import shared_dir, use_utc
from cardlake.sources.tables import PURCHASE_COLUMNS
from cardlake.streaming.feeds import read_if_present

LOG = logging.getLogger(__name__)

TEXT = ("card_id", "merchant_id", "category", "authorized_flag")
WHOLE = {"purchase_id": "bigint", "city_id": "int", "state_id": "int"}
INSTANTS = ("purchase_date", "received_at")


def _value(name: str, kind: str) -> Column:
    return F.try_variant_get("_object", f"$.{name}", kind)


def _type(name: str) -> Column:
    return F.coalesce(F.schema_of_variant(_value(name, "variant")), F.lit("VOID"))


def _read(name: str) -> Column:
    """One known field: text by the text feed's rules, numbers by value."""
    is_text, text = _type(name) == "STRING", _value(name, "string")
    if name in INSTANTS:
        return F.when(is_text, parsing.parse_timestamp(text)).otherwise(F.timestamp_micros(_value(name, "bigint")))
    if name == "purchase_amount":
        number = _value(name, "double")
        return F.when(is_text, parsing.parse_number(text)).when(F.abs(number) < F.lit(float("inf")), number)
    if name == "installments":
        return F.coalesce(F.when(is_text, parsing.parse_whole_number(text)).otherwise(_value(name, "int")), F.lit(0))
    if name in WHOLE:
        return _value(name, WHOLE[name])
    return parsing.default_category(text) if name == "category" else text


def purchases_from_json(objects: DataFrame, column: str = "value") -> DataFrame:
    """Typed purchases and ``extra``, an array of (name, value) for all other fields, ordered by name.

    One row per object.  A missing field or a JSON null counts as NULL and is
    defaulted as in the text feed; so are all fields of text that is no JSON
    object.
    """
    parsed = objects.select(F.col(column).alias("_text"), F.try_parse_json(column).alias("_object"))
    fields = F.filter(F.map_entries(F.from_json("_text", "map<string,string>")), lambda e: ~e["key"].isin(*PURCHASE_COLUMNS) & e["value"].isNotNull())
    extra = F.array_sort(F.transform(fields, lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))))
    return parsed.select(
        *[_read(c).alias(c) for c in PURCHASE_COLUMNS], F.coalesce(extra, F.array().cast("array<struct<name:string,value:string>>")).alias("extra")
    )


def object_shapes(objects: DataFrame, column: str = "value") -> DataFrame:
    """One object of each set of fields and types, and how many have it: (value, objects).

    Text that is no JSON object to Spark's variants is kept as it is.  What
    fields there are, and of which types, can be told from these few rows, so
    the feed is parsed once for it.
    """
    shape = F.schema_of_variant(F.try_parse_json(column))
    return objects.groupBy(shape.alias("_shape"), F.when(shape.isNull(), F.col(column)).alias("_odd")).agg(
        F.min(column).alias("value"), F.count(F.lit(1)).alias("objects")
    ).select("value", "objects")


def incompatible_fields(shapes: DataFrame) -> dict[str, int]:
    """Known fields that came as something else than text or a number, and how often."""
    parsed = shapes.select(F.try_parse_json("value").alias("_object"), "objects")
    odd = r"^(ARRAY|OBJECT|BOOLEAN)"
    counts = parsed.agg(*[F.sum(F.when(_type(c).rlike(odd), F.col("objects"))).alias(c) for c in PURCHASE_COLUMNS]).first().asDict()
    return {c: n for c, n in counts.items() if n}


def take_in_json(spark: SparkSession, objects: DataFrame, root: str, column: str = "value") -> int:
    """Add the purchases of ``objects`` to the table below ``root``; returns the version that holds them.

    A field that no earlier version knows starts a new one.  Known fields of
    an incompatible type are logged as a warning.
    """
    shared_dir(use_utc(spark))
    shapes = object_shapes(objects, column).checkpoint()
    odd = incompatible_fields(shapes)
    if odd:
        LOG.warning("purchase fields of an incompatible type: %s", odd)
    names = shapes.select(F.explode(F.map_keys(F.from_json("value", "map<string,string>"))).alias("name")).distinct()
    held = read_if_present(spark, f"{root}/fields", "name string, version int")
    version = 0 if held is None else held.agg(F.max("version")).first()[0] or 0
    new = names.checkpoint() if held is None else names.join(held, "name", "left_anti").checkpoint()
    if not new.isEmpty():
        version += 1
    purchases_from_json(objects, column).write.mode("append").parquet(f"{root}/purchases/version={version}")
    new.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{root}/fields")
    return version


def read_json_purchases(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The stored purchases, as of a version or all of them."""
    rows = spark.read.parquet(f"{root}/purchases")
    return (rows if version is None else rows.where(F.col("version") <= version)).drop("version")
