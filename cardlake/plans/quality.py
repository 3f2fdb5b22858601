"""Data quality of the raw feeds and the merchant list."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions import parsing
from cardlake.operators import measures
from cardlake.plans import layers
from cardlake.session import run_dir, use_utc
from cardlake.sources import sinks, tables

LOG = logging.getLogger(__name__)

# The declared purchase contract: column name and Spark SQL type, in feed order.
PURCHASE_CONTRACT = [
    ("purchase_id", "bigint"),
    ("card_id", "string"),
    ("merchant_id", "string"),
    ("purchase_date", "timestamp"),
    ("purchase_amount", "double"),
    ("installments", "int"),
    ("category", "string"),
    ("city_id", "int"),
    ("state_id", "int"),
    ("authorized_flag", "string"),
    ("received_at", "timestamp"),
]

# Types a declared type may arrive widened to, within the same kind.
WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint"},
    "smallint": {"int", "bigint"},
    "int": {"bigint"},
    "float": {"double"},
    "date": {"timestamp"},
}

TEXT_TYPES = {"string", "varchar", "char"}

REASONS = ("bad_date", "bad_amount", "bad_installments")


def bad_row_reasons() -> F.Column:
    """Array of the failed reading checks of a raw purchase row, in fixed order."""
    checks = [
        F.when(parsing.timestamp_unreadable("purchase_date"), F.lit("bad_date")),
        F.when(parsing.number_unreadable("purchase_amount"), F.lit("bad_amount")),
        F.when(parsing.whole_number_unreadable("installments"), F.lit("bad_installments")),
    ]
    return F.array_compact(F.array(*checks))


def split_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bad rows with their reasons, good raw rows) of the raw purchase feed."""
    flagged = raw.withColumn("reasons", bad_row_reasons())
    bad = flagged.where(F.size("reasons") > 0).select(
        "purchase_id", "received_at", "purchase_date", "purchase_amount", "installments", "reasons"
    )
    good = flagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def reason_counts(bad: DataFrame) -> DataFrame:
    """Number of quarantined rows per reason."""
    return bad.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine(
    spark: SparkSession,
    purchases_path: str,
    merchants_path: str,
    quarantine_path: str,
    bronze_path: str,
) -> DataFrame:
    """Write unreadable rows to ``quarantine_path`` and the good rows on to bronze.

    Returns the row count per reason of the quarantined rows.
    """
    use_utc(spark)
    bad, good = split_bad_rows(tables.spread(enforce_contract(tables.PURCHASES, spark.read.parquet(purchases_path))))
    sinks.overwrite_parquet(bad, quarantine_path)
    merchants = tables.read_merchants(spark, merchants_path)
    fits = layers.merchant_list_fits(spark, merchants)
    sinks.overwrite_parquet(layers.bronze(good, merchants, broadcast_names=fits), bronze_path)
    return reason_counts(spark.read.parquet(quarantine_path))


def compare_schema(feed: str, schema: T.StructType, contract: list[tuple[str, str]] = PURCHASE_CONTRACT) -> list[tuple]:
    """Rows (feed, column_name, declared_type, found_type, status) for one feed's schema."""
    found = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    declared = {name.lower(): kind for name, kind in contract}
    rows = []
    for name, kind in declared.items():
        have = found.get(name)
        if have is None:
            status = "missing"
        elif have == kind:
            status = "ok"
        elif have in TEXT_TYPES and kind not in TEXT_TYPES:
            status = "parse"
        elif have in WIDER_TYPES.get(kind, set()):
            status = "widen"
        else:
            status = "incompatible"
        rows.append((feed, name, kind, have, status))
    for name, have in found.items():
        if name not in declared:
            rows.append((feed, name, None, have, "extra"))
    return rows


SCHEMA_CHECK_SCHEMA = "feed string, column_name string, declared_type string, found_type string, status string"


def enforce_contract(feed: str, df: DataFrame, contract: list[tuple[str, str]] = PURCHASE_CONTRACT) -> DataFrame:
    """Return ``df`` when its schema can be loaded under the contract; raise otherwise."""
    failed = [r for r in compare_schema(feed, df.schema, contract) if r[4] in ("incompatible", "missing")]
    if failed:
        detail = ", ".join(f"{r[1]} ({r[4]}: {r[3]} for {r[2]})" for r in failed)
        raise ValueError(f"feed {feed} breaks the purchase contract: {detail}")
    return df


def _count_when(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, 1))


def data_quality_from(raw: DataFrame, merchants: DataFrame) -> DataFrame:
    """Daily quality counts of the raw feed per UTC arrival date.

    Three aggregations, none of which moves whole rows: per-day counts of
    missing and unreadable values; unknown merchants, counted per (day,
    merchant) before the anti-join with the merchant list; and first
    arrivals per day, from each purchase's earliest arrival, so that
    re-deliveries are the day's rows minus its first arrivals.
    """
    day = F.to_date("received_at").alias("arrival_date")
    c = _count_when
    main = raw.groupBy(day).agg(
        F.count(F.lit(1)).alias("rows"),
        c(F.col("purchase_date").isNull()).alias("null_date"),
        c(parsing.timestamp_unreadable("purchase_date")).alias("bad_date"),
        c(F.col("purchase_amount").isNull()).alias("null_amount"),
        c(parsing.number_unreadable("purchase_amount")).alias("bad_amount"),
        c(parsing.whole_number_unreadable("installments")).alias("bad_installments"),
        c(F.col("category").isNull()).alias("null_category"),
        c(F.col("merchant_id").isNull()).alias("null_merchant"),
        c(F.col("city_id").isNull() | (F.col("city_id") == -1)).alias("unknown_city"),
    )
    listed = merchants.select("merchant_id").distinct()
    per_merchant = (
        raw.where(F.col("merchant_id").isNotNull())
        .groupBy(day, "merchant_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    unknown = (
        per_merchant.join(listed, "merchant_id", "left_anti")
        .groupBy("arrival_date")
        .agg(F.sum("_n").alias("unknown_merchant"))
    )
    firsts = (
        raw.groupBy("purchase_id")
        .agg(F.min("received_at").alias("_first"))
        .groupBy(F.to_date("_first").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    joined = main.join(unknown, "arrival_date", "left").join(firsts, "arrival_date", "left")
    return joined.select(
        "arrival_date", "rows", "null_date", "bad_date", "null_amount", "bad_amount", "bad_installments",
        "null_category", "null_merchant",
        F.coalesce("unknown_merchant", F.lit(0)).cast("bigint").alias("unknown_merchant"),
        "unknown_city",
        (F.col("rows") - F.coalesce("_firsts", F.lit(0))).alias("redelivered"),
    )


def unmatched_merchants_from(normalized: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchant ids used by purchases but missing from the merchant list, with their trade.

    Purchases are summarised per merchant id first, so the anti-join meets
    one row per id rather than every purchase.
    """
    listed = merchants.select("merchant_id").distinct()
    per_id = normalized.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    return per_id.join(listed, "merchant_id", "left_anti")


def duplicate_merchant_ids_from(merchants: DataFrame) -> DataFrame:
    """Merchant ids listed more than once, with their distinct names in code point order."""
    per_id = merchants.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("merchant_name")).alias("names"),
    )
    return per_id.where(F.col("rows") > 1).select("merchant_id", "rows", "names", F.size("names").alias("name_count"))


def shared_merchant_names_from(merchants: DataFrame, silver: DataFrame | measures.Totals) -> DataFrame:
    """Names the merchant list gives to several ids, with the silver rows they merge."""
    shared = (
        merchants.where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(F.countDistinct("merchant_id").alias("id_count"))
        .where(F.col("id_count") > 1)
    )
    source = silver if isinstance(silver, measures.Totals) else measures.SilverTotals(silver)
    used = source.totals(["merchant_name"]).select("merchant_name", F.col(measures.N).alias("silver_rows"))
    return shared.join(used, "merchant_name", "left").select(
        "merchant_name", "id_count", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows")
    )


# Jobs --------------------------------------------------------------------

def _merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_merchants(spark, tables.table_path(data_dir, tables.MERCHANTS))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts of the raw purchase feed."""
    use_utc(spark)
    return data_quality_from(tables.read_purchases(spark, data_dir), _merchants(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set unreadable raw purchases aside in a quarantine folder; returns the quarantined rows.

    The number of rows per reason is logged.
    """
    root = run_dir(spark, "quarantine")
    counts = quarantine(
        spark,
        tables.table_path(data_dir, tables.PURCHASES),
        tables.table_path(data_dir, tables.MERCHANTS),
        f"{root}/quarantine",
        f"{root}/bronze",
    )
    LOG.info("quarantined rows per reason: %s", {r["reason"]: r["rows"] for r in counts.orderBy("reason").collect()})
    return spark.read.parquet(f"{root}/quarantine")


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase feed's columns against the declared contract."""
    rows = []
    for feed in (tables.PURCHASES, tables.PURCHASES_TYPED):
        rows += compare_schema(feed, tables.read_table(spark, data_dir, feed).schema)
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def unmatched_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ids the purchases use but the merchant list lacks."""
    return unmatched_merchants_from(layers.load_normalized(spark, data_dir), _merchants(spark, data_dir))


def duplicate_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ids listed more than once."""
    return duplicate_merchant_ids_from(_merchants(spark, data_dir))


def shared_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant names carried by several ids."""
    return shared_merchant_names_from(_merchants(spark, data_dir), layers.load_totals(spark, data_dir))



# Reference SQL (DuckDB dialect) ---------------------------------------------

UNMATCHED_MERCHANT_IDS_SQL = "WITH " + layers.NORMALIZED_SQL_CTE + """
SELECT merchant_id, COUNT(*) AS purchases, MIN(purchase_date) AS first_purchase, MAX(purchase_date) AS last_purchase
FROM normalized
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants)
GROUP BY merchant_id"""

SHARED_MERCHANT_NAMES_SQL = "WITH " + layers.SILVER_SQL_CTE + """,
shared AS (
  SELECT merchant_name, COUNT(DISTINCT merchant_id) AS id_count FROM merchants
  WHERE merchant_name IS NOT NULL GROUP BY merchant_name HAVING COUNT(DISTINCT merchant_id) > 1)
SELECT s.merchant_name, s.id_count, (SELECT COUNT(*) FROM silver v WHERE v.merchant_name = s.merchant_name) AS silver_rows
FROM shared s"""

DUPLICATE_MERCHANT_IDS_SQL = """
SELECT merchant_id, COUNT(*) AS rows, list_sort(list_distinct(list(merchant_name))) AS names,
       CAST(len(list_distinct(list(merchant_name))) AS INTEGER) AS name_count
FROM merchants GROUP BY merchant_id HAVING COUNT(*) > 1"""

DATA_QUALITY_REPORT_SQL = "WITH " + layers.NORMALIZED_SQL_CTE + """,
flagged AS (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY received_at) AS arrival FROM normalized)
SELECT CAST(received_at AS DATE) AS arrival_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE date_text IS NULL) AS null_date,
  COUNT(*) FILTER (WHERE date_text IS NOT NULL AND purchase_date IS NULL) AS bad_date,
  COUNT(*) FILTER (WHERE amount_text IS NULL) AS null_amount,
  COUNT(*) FILTER (WHERE amount_text IS NOT NULL AND purchase_amount IS NULL) AS bad_amount,
  COUNT(*) FILTER (WHERE installments_text IS NOT NULL AND installments_read IS NULL) AS bad_installments,
  COUNT(*) FILTER (WHERE category_text IS NULL) AS null_category,
  COUNT(*) FILTER (WHERE merchant_id IS NULL) AS null_merchant,
  COUNT(*) FILTER (WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants))
    AS unknown_merchant,
  COUNT(*) FILTER (WHERE city_id IS NULL OR city_id = -1) AS unknown_city,
  COUNT(*) FILTER (WHERE arrival > 1) AS redelivered
FROM flagged GROUP BY 1"""

QUARANTINE_BAD_ROWS_SQL = "WITH " + layers.NORMALIZED_SQL_CTE + """
SELECT purchase_id, received_at, date_text AS purchase_date, amount_text AS purchase_amount,
       installments_text AS installments,
       list_filter([CASE WHEN date_text IS NOT NULL AND purchase_date IS NULL THEN 'bad_date' END,
                    CASE WHEN amount_text IS NOT NULL AND purchase_amount IS NULL THEN 'bad_amount' END,
                    CASE WHEN installments_text IS NOT NULL AND installments_read IS NULL THEN 'bad_installments' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM normalized
WHERE (date_text IS NOT NULL AND purchase_date IS NULL) OR (amount_text IS NOT NULL AND purchase_amount IS NULL)
   OR (installments_text IS NOT NULL AND installments_read IS NULL)"""
