"""Scans of the raw inputs.

Every reader takes the folder (or full path) it reads from; nothing here
names a fixed location.  Tables are Parquet except the merchant list, which
may also arrive as a CSV export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PURCHASES = "purchases"
PURCHASES_TYPED = "purchases_typed"
MERCHANTS = "merchants"
PURCHASE_FIXES = "purchase_fixes"
MERCHANT_CHANGES = "merchant_changes"

# Columns of the raw text feed, in the order it delivers them.
PURCHASE_COLUMNS = [
    "purchase_id", "card_id", "merchant_id", "purchase_date", "purchase_amount",
    "installments", "category", "city_id", "state_id", "authorized_flag", "received_at",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the scan has fewer splits than cores.

    A feed delivered as a few large unsplittable row groups would otherwise
    parse and pre-aggregate in a handful of tasks.  Inputs with at least one
    split per core, the normal case at scale, are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw text purchase feed, spread over all cores (see ``spread``)."""
    return spread(read_table(spark, data_dir, PURCHASES))


def read_merchants(spark: SparkSession, path: str, *, infer_types: bool = False) -> DataFrame:
    """The merchant list with every column as text, from Parquet or a CSV export.

    ``path`` ending in ``.csv`` (or a folder of CSV files passed with that
    suffix) is read as CSV with a header; anything else as Parquet.  With
    ``infer_types`` the columns are typed from their values (see
    ``infer_column_types``).
    """
    if path.endswith(".csv"):
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.parquet(path)
        if any(f.dataType.simpleString() != "string" for f in df.schema.fields):
            df = df.select(*[F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])
    return infer_column_types(df) if infer_types else df


# Value shapes recognised by type inference, tried in this order.
_DIGITS = r"^[0-9]+$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_INT_MAX = 2147483647


def infer_column_types(df: DataFrame) -> DataFrame:
    """Type each text column from its values in one distributed pass.

    A column whose non-NULL values are all digits becomes int (bigint when a
    value exceeds the int range), all ``yyyy-MM-dd`` dates becomes date;
    anything else, or a column with no values, stays text.  One aggregate
    collects a flag per column, so the cost is one scan of the table.
    """
    text_fields = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not text_fields:
        return df
    checks = []
    for name in text_fields:
        c = F.col(name)
        present = c.isNotNull()
        checks += [
            F.count(c).alias(f"{name}__n"),
            F.count(F.when(present & c.rlike(_DIGITS), 1)).alias(f"{name}__digits"),
            F.max(c.try_cast("bigint")).alias(f"{name}__max"),
            F.count(c.try_cast("bigint")).alias(f"{name}__whole"),
            F.count(F.when(present & F.try_to_date(c, "yyyy-MM-dd").isNotNull() & c.rlike(_DATE), 1)).alias(f"{name}__dates"),
        ]
    stats = df.agg(*checks).first()
    out = []
    for f in df.schema.fields:
        name = f.name
        if name not in text_fields:
            out.append(F.col(name))
            continue
        n = stats[f"{name}__n"]
        if n and stats[f"{name}__digits"] == n == stats[f"{name}__whole"]:
            big = stats[f"{name}__max"] is not None and stats[f"{name}__max"] > _INT_MAX
            out.append(F.col(name).try_cast("bigint" if big else "int").alias(name))
        elif n and stats[f"{name}__dates"] == n:
            out.append(F.try_to_date(F.col(name), "yyyy-MM-dd").alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
