"""Cleaning the raw feed and attaching merchant names."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import parsing


def normalize_purchases(raw: DataFrame, unknown_category: str = parsing.UNKNOWN_CATEGORY) -> DataFrame:
    """Type and default the raw text columns; no row is dropped.

    ``purchase_date`` becomes a UTC timestamp, ``purchase_amount`` a finite
    double, ``installments`` an int (0 when missing or unreadable) and a
    missing ``category`` becomes ``unknown_category``.  Other columns pass
    through unchanged and keep their position.
    """
    return raw.withColumns(
        {
            "purchase_date": parsing.parse_timestamp("purchase_date"),
            "purchase_amount": parsing.parse_number("purchase_amount"),
            "installments": parsing.parse_installments("installments"),
            "category": parsing.default_category("category", unknown_category),
        }
    )


def unique_merchants(merchants: DataFrame) -> DataFrame:
    """One row per merchant id with its smallest non-NULL name (code point order)."""
    return merchants.groupBy("merchant_id").agg(F.min("merchant_name").alias("merchant_name"))


# Tasks that share the purchases of one merchant when the merchant list is shuffled.
MERCHANT_PARTS = 32


def join_by_merchant(purchases: DataFrame, listed: DataFrame, *, broadcast: bool) -> DataFrame:
    """Left join on the exact merchant id; ``merchant_id`` comes first.

    ``broadcast`` ships ``listed`` to every task; callers set it after
    checking its size.  Otherwise both sides are shuffled by merchant id and
    one of ``MERCHANT_PARTS`` parts of its purchases, with ``listed`` copied
    to each part, so that no merchant's purchases (nor those without a
    merchant) meet in one task.
    """
    if broadcast:
        return purchases.join(F.broadcast(listed), "merchant_id", "left")
    # The id alone where there is one, so that no further column has to be read.
    told_apart_by = ["purchase_id"] if "purchase_id" in purchases.columns else [f"`{c}`" for c in purchases.columns]
    part = F.pmod(F.xxhash64(*told_apart_by), F.lit(MERCHANT_PARTS)).cast("int")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(MERCHANT_PARTS - 1)))
    return purchases.withColumn("_merchant_part", part).join(
        listed.withColumn("_merchant_part", every_part), ["merchant_id", "_merchant_part"], "left"
    ).drop("_merchant_part")


def attach_merchant_names(purchases: DataFrame, merchants: DataFrame, *, broadcast_names: bool = False) -> DataFrame:
    """Left-join purchases to the merchant list on the exact merchant id.

    A purchase matching k merchant rows yields k rows (the list is not
    de-duplicated here); an unmatched purchase keeps one row.  The name falls
    back to the id when the matched name is NULL or nothing matched.  The
    output is ``merchant_id``, the other purchase columns, then
    ``merchant_name``.  ``broadcast_names`` is as in ``join_by_merchant``.
    """
    names = merchants.select("merchant_id", F.col("merchant_name").alias("_listed_name"))
    joined = join_by_merchant(purchases, names, broadcast=broadcast_names)
    return joined.withColumn(
        "merchant_name", F.coalesce(F.col("_listed_name"), F.col("merchant_id").cast("string"))
    ).drop("_listed_name")


def repeat_as_listed(purchases: DataFrame, merchants: DataFrame, fits: Callable[[DataFrame], bool]) -> DataFrame:
    """The rows that ``attach_merchant_names`` gives, without the names.

    Only ids listed more than once change the rows, so only these are
    joined.  ``fits`` tells of a table whether it may be broadcast.
    """
    repeated = merchants.groupBy("merchant_id").agg(F.count("*").alias("_times")).where("_times > 1")
    copies = repeated.select("merchant_id", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy"))
    return join_by_merchant(purchases, copies, broadcast=fits(copies)).drop("_copy")


def first_arrivals(df: DataFrame, key: str = "purchase_id", order: Sequence[str] = ("received_at",)) -> DataFrame:
    """Keep, per ``key``, the row that arrived first (smallest ``order``).

    Rows tying on all these columns are copies, so any of them may be kept.
    The first row is told by having none before it: a filter on a row number
    would make Spark sort every task's whole input before the shuffle as well.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_earlier", F.lag(F.lit(1)).over(w)).where("_earlier IS NULL").drop("_earlier")


def well_dated(normalized: DataFrame, longest_delay_days: int = 365) -> DataFrame:
    """Purchases dated at most ``longest_delay_days`` before they arrived, and not after."""
    earliest = F.col("received_at") - F.expr(f"INTERVAL {longest_delay_days * 24} HOURS")
    return normalized.where((F.col("purchase_date") <= F.col("received_at")) & (F.col("purchase_date") >= earliest))
