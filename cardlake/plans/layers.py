"""The bronze, silver and report frames, built in memory from the raw tables.

Analyses start from these plans rather than from files, so Catalyst sees
the whole pipeline from the scans on, prunes every column an analysis does
not need and pushes its filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import buckets
from cardlake.operators import cleaning, measures
from cardlake.session import use_utc
from cardlake.sources import tables


# Largest merchant list (rows) shipped whole to every task; above it, jobs
# that only need totals per name aggregate purchases before naming them.
DEFAULT_BROADCAST_MERCHANT_ROWS = 200_000


def bronze(
    purchases: DataFrame, merchants: DataFrame, *, dedupe_merchants: bool = False, broadcast_names: bool = False
) -> DataFrame:
    """Normalized purchases with merchant names attached; no purchase dropped."""
    listed = cleaning.unique_merchants(merchants) if dedupe_merchants else merchants
    return cleaning.attach_merchant_names(cleaning.normalize_purchases(purchases), listed, broadcast_names=broadcast_names)


def silver(bronze_df: DataFrame) -> DataFrame:
    """Bronze plus ``year_month``, ``hour`` and ``is_installment``."""
    return bronze_df.withColumns(
        {
            "year_month": buckets.year_month("purchase_date"),
            "hour": buckets.hour_bucket("purchase_date"),
            "is_installment": buckets.installment_flag("installments"),
        }
    )


def report_frame(bronze_df: DataFrame) -> DataFrame:
    """Bronze plus ``year_month`` only: the report's in-memory preparation."""
    return bronze_df.withColumn("year_month", buckets.year_month("purchase_date"))


def broadcast_bound(spark: SparkSession) -> int:
    """Merchant-list rows allowed for a broadcast (``spark.cardlake.broadcastMerchantRows``)."""
    return int(spark.conf.get("spark.cardlake.broadcastMerchantRows", str(DEFAULT_BROADCAST_MERCHANT_ROWS)))


def merchant_list_fits(spark: SparkSession, merchants: DataFrame) -> bool:
    """Whether the merchant list is small enough to broadcast, checked by counting it."""
    bound = broadcast_bound(spark)
    return merchants.limit(bound + 1).count() <= bound


def load_bronze(spark: SparkSession, data_dir: str, *, dedupe_merchants: bool = False) -> DataFrame:
    use_utc(spark)
    merchants = tables.read_merchants(spark, tables.table_path(data_dir, tables.MERCHANTS))
    purchases = tables.read_purchases(spark, data_dir)
    fits = merchant_list_fits(spark, merchants)
    return bronze(purchases, merchants, dedupe_merchants=dedupe_merchants, broadcast_names=fits)


def load_totals(spark: SparkSession, data_dir: str) -> measures.Totals:
    """Per-group sales measures over silver, computed the cheaper way for the merchant list's size.

    A list within the broadcast bound is joined to every purchase in the
    tasks that read them; a larger one is joined to purchases already
    aggregated per group and merchant id (see ``measures.NamedTotals``).
    """
    use_utc(spark)
    merchants = tables.read_merchants(spark, tables.table_path(data_dir, tables.MERCHANTS))
    purchases = tables.read_purchases(spark, data_dir)
    if merchant_list_fits(spark, merchants):
        return measures.SilverTotals(silver(bronze(purchases, merchants, broadcast_names=True)))
    unnamed = silver(cleaning.normalize_purchases(purchases))
    return measures.NamedTotals(unnamed, merchants)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed from the raw tables in ``data_dir``."""
    return silver(load_bronze(spark, data_dir))


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows without merchant names, for analyses that return none.

    A purchase still counts once for every time its merchant is listed, but
    the merchant list itself is never joined to purchases.
    """
    use_utc(spark)
    merchants = tables.read_merchants(spark, tables.table_path(data_dir, tables.MERCHANTS))
    purchases = cleaning.normalize_purchases(tables.read_purchases(spark, data_dir))
    return silver(cleaning.repeat_as_listed(purchases, merchants, lambda listed: merchant_list_fits(spark, listed)))


def load_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report frame computed from the raw tables in ``data_dir``."""
    return report_frame(load_bronze(spark, data_dir))


def load_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized purchases (no names) from the raw tables in ``data_dir``."""
    use_utc(spark)
    return cleaning.normalize_purchases(tables.read_purchases(spark, data_dir))


def load_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per purchase id, the first to arrive.

    Rows are shuffled by purchase id right after the scan, which spreads them
    over all cores.
    """
    use_utc(spark)
    return cleaning.first_arrivals(tables.read_table(spark, data_dir, tables.PURCHASES))


# Jobs -------------------------------------------------------------------

def normalize_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and defaulted purchases, one row per raw row."""
    return load_normalized(spark, data_dir)


def prepare_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows plus the month column, computed without writing anything."""
    return load_report_frame(spark, data_dir)


def dedupe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per purchase id: its earliest arrival."""
    return load_first_arrivals(spark, data_dir)


# Reference SQL (DuckDB dialect) over tables registered under their own names.
# It restates the cleaning rules independently of the DataFrame code so tests
# can compare the two; every analysis's reference SQL starts from these.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_NUMBER_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

NORMALIZED_SQL_CTE = rf"""
raw_text AS (
  SELECT *, trim(purchase_date, {_WS}) AS _d, trim(purchase_amount, {_WS}) AS _a,
         trim(installments, {_WS}) AS _i
  FROM purchases
),
normalized AS (
  SELECT purchase_id, card_id, merchant_id,
    CASE
      WHEN regexp_full_match(_d, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
        THEN try_strptime(_d, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(_d, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(Z|[+-]\d{{2}}:\d{{2}})?')
        THEN try_strptime(substr(_d, 1, 19), '%Y-%m-%dT%H:%M:%S')
             - to_minutes(CASE WHEN length(_d) = 25
                 THEN (CASE WHEN substr(_d, 20, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(_d, 21, 2) AS INTEGER) * 60 + CAST(substr(_d, 24, 2) AS INTEGER))
                 ELSE 0 END)
      WHEN regexp_full_match(_d, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(_d, '%Y-%m-%d')
    END AS purchase_date,
    CASE WHEN regexp_full_match(_a, '{_NUMBER_RE}') AND isfinite(TRY_CAST(_a AS DOUBLE))
      THEN TRY_CAST(_a AS DOUBLE) END AS purchase_amount,
    COALESCE(CASE WHEN regexp_full_match(_i, '{_NUMBER_RE}') AND isfinite(TRY_CAST(_i AS DOUBLE))
      THEN TRY_CAST(trunc(TRY_CAST(_i AS DOUBLE)) AS INTEGER) END, 0) AS installments,
    COALESCE(category, 'Unknown category') AS category,
    city_id, state_id, authorized_flag, CAST(received_at AS TIMESTAMP) AS received_at,
    purchase_date AS date_text, purchase_amount AS amount_text, installments AS installments_text,
    category AS category_text,
    CASE WHEN regexp_full_match(_i, '{_NUMBER_RE}') AND isfinite(TRY_CAST(_i AS DOUBLE))
      THEN TRY_CAST(trunc(TRY_CAST(_i AS DOUBLE)) AS INTEGER) END AS installments_read
  FROM raw_text
)"""

# The same for the first arrival of each purchase alone.
FIRST_ARRIVALS_SQL_CTE = NORMALIZED_SQL_CTE.replace("FROM purchases\n)", """FROM purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY received_at) = 1
)""", 1)

SILVER_SQL_CTE = NORMALIZED_SQL_CTE + r""",
bronze AS (
  SELECT n.merchant_id, n.purchase_id, n.card_id, n.purchase_date, n.purchase_amount, n.installments,
         n.category, n.city_id, n.state_id, n.authorized_flag, n.received_at,
         COALESCE(m.merchant_name, n.merchant_id) AS merchant_name
  FROM normalized n LEFT JOIN merchants m ON n.merchant_id = m.merchant_id
),
silver AS (
  SELECT *, strftime(purchase_date, '%Y-%m') AS year_month,
         strftime(purchase_date, '%H') || '00' AS hour,
         CASE WHEN installments > 1 THEN 1 ELSE 0 END AS is_installment
  FROM bronze
)"""

NORMALIZE_PURCHASES_SQL = "WITH " + NORMALIZED_SQL_CTE + """
SELECT purchase_id, card_id, merchant_id, purchase_date, purchase_amount, installments, category,
       city_id, state_id, authorized_flag, received_at FROM normalized"""

PREPARE_REPORT_FRAME_SQL = "WITH " + SILVER_SQL_CTE + """
SELECT merchant_id, purchase_id, card_id, purchase_date, purchase_amount, installments, category, city_id,
       state_id, authorized_flag, received_at, merchant_name, year_month FROM silver"""

DEDUPE_PURCHASES_SQL = """
SELECT purchase_id, card_id, merchant_id, purchase_date, purchase_amount, installments, category,
       city_id, state_id, authorized_flag, CAST(received_at AS TIMESTAMP) AS received_at
FROM purchases
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY received_at) = 1"""

TRANSFORM_SILVER_SQL = "WITH " + SILVER_SQL_CTE + "\nSELECT * FROM silver"

INGEST_BRONZE_SQL = "WITH " + SILVER_SQL_CTE + "\nSELECT * FROM bronze"
