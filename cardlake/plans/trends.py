"""Sales and merchant activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import buckets, money
from cardlake.functions.parsing import UNKNOWN_CATEGORY
from cardlake.plans import gold, layers
from cardlake.session import shared_dir, use_utc
from cardlake.sources import tables

_HOUR_MICROS = 3600 * 1_000_000


def cumulative_city_sales_from(silver: DataFrame) -> DataFrame:
    """Monthly sales per city with the running total since the city's first month."""
    monthly = (
        silver.where(F.col("year_month").isNotNull())
        .groupBy("city_id", "year_month")
        .agg(*money.both_sums("purchase_amount", "_s"))
    )
    running = Window.partitionBy("city_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "city_id",
        "year_month",
        money.joined(F.col("_s"), F.col("_s_rest")).alias("month_sales"),
        money.joined(F.sum("_s").over(running), F.sum("_s_rest").over(running)).alias("running_sales"),
    )


def month_over_month_from(cumulative: DataFrame) -> DataFrame:
    """Each city-month against the same city's calendar month just before."""
    w = Window.partitionBy("city_id").orderBy("year_month")
    prev_month = F.lag("year_month").over(w)
    prev_sales = F.lag("month_sales").over(w)
    staged = cumulative.withColumns({"_pm": prev_month, "_ps": prev_sales})
    adjacent = buckets.month_index("_pm") == buckets.month_index("year_month") - 1
    prev = F.when(adjacent, F.col("_ps"))
    return staged.select(
        "city_id",
        "year_month",
        "month_sales",
        prev.alias("prev_sales"),
        F.when(prev.isNotNull() & (prev != 0), F.col("month_sales") / prev - 1).alias("growth"),
    )


def yoy_growth_from(series: DataFrame) -> DataFrame:
    """Each month's sales against the same calendar month one year earlier."""
    months = series.where(F.col("year_month").isNotNull()).withColumn("_m", buckets.month_index("year_month"))
    prior = months.select((F.col("_m") + 12).alias("_m"), F.col("sales_amount").alias("prior_sales"))
    joined = months.join(prior, "_m", "left")
    return joined.select(
        "year_month",
        "sales_amount",
        "prior_sales",
        F.when(
            F.col("prior_sales").isNotNull() & (F.col("prior_sales") != 0),
            F.col("sales_amount").cast("double") / F.col("prior_sales").cast("double") - 1,
        ).alias("growth"),
    )


def missing_category_rate_from(silver: DataFrame) -> DataFrame:
    """Purchases without a category per month, and their share."""
    unknown = F.count(F.when(F.col("category") == UNKNOWN_CATEGORY, 1))
    return silver.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        unknown.alias("unknown_rows"),
        (unknown / F.count(F.lit(1))).alias("unknown_share"),
    )


def _delay_micros() -> F.Column:
    return F.unix_micros("received_at") - F.unix_micros("purchase_date")


def late_arrivals_from(normalized: DataFrame) -> DataFrame:
    """Per purchase month: rows, rows over a day late, over 30 days late, and the longest delay."""
    dated = normalized.where(F.col("purchase_date").isNotNull())
    delay = _delay_micros()
    return dated.groupBy(buckets.year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > 24 * _HOUR_MICROS, 1)).alias("late_rows"),
        F.count(F.when(delay > 30 * 24 * _HOUR_MICROS, 1)).alias("very_late_rows"),
        (F.max(delay) / F.lit(float(_HOUR_MICROS))).alias("max_delay_hours"),
    )


def activity_span_from(normalized: DataFrame) -> DataFrame:
    """Per merchant id: purchases, sales, first and last purchase and active months.

    Aggregated per (merchant, month) first and then per merchant, which
    counts distinct months without duplicating rows for a distinct count.
    """
    rows = normalized.where(F.col("merchant_id").isNotNull())
    monthly = rows.groupBy("merchant_id", buckets.year_month("purchase_date").alias("_ym")).agg(
        F.count(F.lit(1)).alias("_n"),
        *money.both_sums("purchase_amount", "_s"),
        F.count("purchase_amount").alias("_k"),
        F.min("purchase_date").alias("_first"),
        F.max("purchase_date").alias("_last"),
    )
    return monthly.groupBy("merchant_id").agg(
        F.sum("_n").alias("purchases"),
        F.when(F.sum("_k") > 0, money.joined(F.sum("_s"), F.sum("_s_rest"))).alias("total_amount"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.count("_ym").alias("active_months"),
    )


def dormant_from(normalized: DataFrame, days: int = 90) -> DataFrame:
    """Merchants whose latest purchase is more than ``days`` before the latest purchase in the data."""
    shared_dir(normalized.sparkSession)
    rows = normalized.where(F.col("merchant_id").isNotNull() & F.col("purchase_date").isNotNull())
    per_merchant = rows.groupBy("merchant_id").agg(
        F.max("purchase_date").alias("last_purchase"), F.count(F.lit(1)).alias("purchases")
    ).checkpoint()
    latest = per_merchant.agg(F.max("last_purchase")).first()[0]
    if latest is None:
        return per_merchant.where(F.lit(False))
    cutoff = F.lit(latest) - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    return per_merchant.where(F.col("last_purchase") < cutoff).select("merchant_id", "last_purchase", "purchases")


def new_merchants_from(normalized: DataFrame) -> DataFrame:
    """Merchants starting each month and the running number seen so far.

    The running sum runs over one row per month, a bounded series, so a
    single ordered window is cheap.
    """
    rows = normalized.where(F.col("merchant_id").isNotNull() & F.col("purchase_date").isNotNull())
    first = rows.groupBy("merchant_id").agg(F.min("purchase_date").alias("_first"))
    monthly = first.groupBy(buckets.year_month("_first").alias("year_month")).agg(F.count(F.lit(1)).alias("new_merchants"))
    running = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("merchants_to_date", F.sum("new_merchants").over(running))


def weekday_hour_from(silver: DataFrame) -> DataFrame:
    """Purchases and sales per UTC weekday (1 = Monday) and hour of day."""
    dated = silver.where(F.col("purchase_date").isNotNull())
    weekday = (F.pmod(F.dayofweek("purchase_date") + 5, F.lit(7)) + 1).alias("weekday")
    return dated.groupBy(weekday, F.hour("purchase_date").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("purchases"),
        money.exact_sum("purchase_amount").alias("sales"),
    )


def merchant_monthly_summary_from(normalized: DataFrame) -> DataFrame:
    """Monthly statement per merchant id: purchases, sales, mean ticket and distinct cards.

    Aggregated per card first, then per merchant and month, so distinct
    cards come from a plain count instead of a distinct-count expansion.
    """
    rows = normalized.where(F.col("merchant_id").isNotNull() & F.col("purchase_date").isNotNull())
    per_card = rows.groupBy("merchant_id", buckets.year_month("purchase_date").alias("year_month"), "card_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *money.both_sums("purchase_amount", "_s"),
        F.count("purchase_amount").alias("_k"),
    )
    totals = per_card.groupBy("merchant_id", "year_month").agg(
        F.sum("_n").alias("purchases"),
        F.sum("_s").alias("_s"),
        F.sum("_s_rest").alias("_s_rest"),
        F.sum("_k").alias("_k"),
        F.count("card_id").alias("cards"),
    )
    sales = F.when(F.col("_k") > 0, money.joined(F.col("_s"), F.col("_s_rest")))
    return totals.select(
        "merchant_id", "year_month", "purchases", sales.alias("sales"), (sales / F.col("_k")).alias("avg_amount"), "cards"
    )


def repeat_customers_from(raw: DataFrame) -> DataFrame:
    """Per merchant id: distinct cards and cards back for a second distinct purchase.

    A card is a repeat customer when its smallest and largest purchase ids
    at the merchant differ, which one aggregation with partial results finds.
    """
    rows = raw.where(F.col("merchant_id").isNotNull() & F.col("card_id").isNotNull())
    per_card = rows.groupBy("merchant_id", "card_id").agg(
        (F.min("purchase_id") != F.max("purchase_id")).alias("_repeat")
    )
    repeat = F.count(F.when(F.col("_repeat"), 1))
    return per_card.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"),
        repeat.alias("repeat_cards"),
        (repeat / F.count(F.lit(1))).alias("repeat_share"),
    )


def decline_rate_from(normalized: DataFrame) -> DataFrame:
    """Per city and purchase month: authorised and declined purchases and the decline rate.

    A flag of exactly ``Y`` is authorised and ``N`` declined; other or
    missing flags count as purchases but in neither, and the rate is over
    flagged purchases only (NULL when none is flagged).
    """
    dated = normalized.where(F.col("purchase_date").isNotNull())
    flag = F.col("authorized_flag")
    authorised = F.count(F.when(flag == "Y", 1))
    declined = F.count(F.when(flag == "N", 1))
    return dated.groupBy("city_id", buckets.year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("purchases"),
        authorised.alias("authorized"),
        declined.alias("declined"),
        F.when(authorised + declined > 0, declined / (authorised + declined)).alias("decline_rate"),
    )


# Jobs --------------------------------------------------------------------

def cumulative_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per city with running totals."""
    return cumulative_city_sales_from(layers.load_sales(spark, data_dir))


def month_over_month_city_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month sales growth per city."""
    return month_over_month_from(cumulative_city_sales(spark, data_dir))


def yoy_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of monthly sales."""
    return yoy_growth_from(gold.monthly_sales_series(spark, data_dir))


def missing_category_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchases without a category per month."""
    return missing_category_rate_from(layers.load_sales(spark, data_dir))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late purchases reach the feed, per purchase month."""
    return late_arrivals_from(layers.load_normalized(spark, data_dir))


def merchant_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each merchant id first and last traded, in how many months and how much."""
    return activity_span_from(layers.load_normalized(spark, data_dir))


def dormant_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with no purchase in the last 90 days of the data."""
    return dormant_from(layers.load_normalized(spark, data_dir))


def new_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants starting to trade each month, with the running total."""
    return new_merchants_from(layers.load_normalized(spark, data_dir))


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and sales by weekday and hour of day."""
    return weekday_hour_from(layers.load_sales(spark, data_dir))


def merchant_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A monthly statement per merchant id."""
    return merchant_monthly_summary_from(layers.load_normalized(spark, data_dir))


def decline_rate_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchases declined per city and month, for spotting payment problems by market."""
    return decline_rate_from(layers.load_normalized(spark, data_dir))


def merchant_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many paying cards come back to each merchant."""
    use_utc(spark)
    return repeat_customers_from(tables.read_purchases(spark, data_dir))


# Reference SQL (DuckDB dialect) ---------------------------------------------

_SILVER = "WITH " + layers.SILVER_SQL_CTE
_NORMALIZED = "WITH " + layers.NORMALIZED_SQL_CTE
_MONEY = "CAST(SUM(CAST(purchase_amount AS DECIMAL(28,6))) AS DOUBLE)"

CUMULATIVE_CITY_SALES_SQL = _SILVER + """,
monthly AS (
  SELECT city_id, year_month, COALESCE(SUM(CAST(purchase_amount AS DECIMAL(28,6))), 0) AS s
  FROM silver WHERE year_month IS NOT NULL GROUP BY ALL)
SELECT city_id, year_month, CAST(s AS DOUBLE) AS month_sales,
       CAST(SUM(s) OVER (PARTITION BY city_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_sales
FROM monthly"""

MONTH_OVER_MONTH_CITY_GROWTH_SQL = _SILVER + """,
monthly AS (
  SELECT city_id, year_month, CAST(COALESCE(SUM(CAST(purchase_amount AS DECIMAL(28,6))), 0) AS DOUBLE) AS month_sales,
         CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS m
  FROM silver WHERE year_month IS NOT NULL GROUP BY city_id, year_month)
SELECT a.city_id, a.year_month, a.month_sales, b.month_sales AS prev_sales,
       CASE WHEN b.month_sales <> 0 THEN a.month_sales / b.month_sales - 1 END AS growth
FROM monthly a LEFT JOIN monthly b ON a.city_id IS NOT DISTINCT FROM b.city_id AND a.m = b.m + 1"""

MISSING_CATEGORY_RATE_BY_MONTH_SQL = _SILVER + """
SELECT year_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE category = 'Unknown category') AS unknown_rows,
       COUNT(*) FILTER (WHERE category = 'Unknown category') / COUNT(*) AS unknown_share
FROM silver GROUP BY year_month"""

LATE_ARRIVALS_BY_MONTH_SQL = _NORMALIZED + """
SELECT strftime(purchase_date, '%Y-%m') AS year_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE received_at - purchase_date > INTERVAL 24 HOURS) AS late_rows,
       COUNT(*) FILTER (WHERE received_at - purchase_date > INTERVAL 720 HOURS) AS very_late_rows,
       MAX(epoch_us(received_at) - epoch_us(purchase_date)) / 3600000000.0 AS max_delay_hours
FROM normalized WHERE purchase_date IS NOT NULL GROUP BY 1"""

MERCHANT_ACTIVITY_SPAN_SQL = _NORMALIZED + f"""
SELECT merchant_id, COUNT(*) AS purchases, {_MONEY} AS total_amount, MIN(purchase_date) AS first_purchase,
       MAX(purchase_date) AS last_purchase, COUNT(DISTINCT strftime(purchase_date, '%Y-%m')) AS active_months
FROM normalized WHERE merchant_id IS NOT NULL GROUP BY merchant_id"""

DORMANT_MERCHANTS_SQL = _NORMALIZED + """,
per AS (
  SELECT merchant_id, MAX(purchase_date) AS last_purchase, COUNT(*) AS purchases FROM normalized
  WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY merchant_id)
SELECT * FROM per WHERE last_purchase < (SELECT MAX(last_purchase) FROM per) - INTERVAL 2160 HOURS"""

NEW_MERCHANTS_BY_MONTH_SQL = _NORMALIZED + """,
firsts AS (
  SELECT merchant_id, strftime(MIN(purchase_date), '%Y-%m') AS year_month FROM normalized
  WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY merchant_id),
monthly AS (SELECT year_month, COUNT(*) AS new_merchants FROM firsts GROUP BY year_month)
SELECT year_month, new_merchants,
       CAST(SUM(new_merchants) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS merchants_to_date
FROM monthly"""

WEEKDAY_HOUR_SALES_SQL = _SILVER + f"""
SELECT CAST(isodow(purchase_date) AS INTEGER) AS weekday, CAST(hour(purchase_date) AS INTEGER) AS hour_of_day,
       COUNT(*) AS purchases, {_MONEY} AS sales
FROM silver WHERE purchase_date IS NOT NULL GROUP BY 1, 2"""

MERCHANT_MONTHLY_SUMMARY_SQL = _NORMALIZED + f"""
SELECT merchant_id, strftime(purchase_date, '%Y-%m') AS year_month, COUNT(*) AS purchases, {_MONEY} AS sales,
       {_MONEY} / COUNT(purchase_amount) AS avg_amount, COUNT(DISTINCT card_id) AS cards
FROM normalized WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2"""

MERCHANT_REPEAT_CUSTOMERS_SQL = """
WITH per_card AS (
  SELECT merchant_id, card_id, COUNT(DISTINCT purchase_id) AS p FROM purchases
  WHERE merchant_id IS NOT NULL AND card_id IS NOT NULL GROUP BY ALL)
SELECT merchant_id, COUNT(*) AS cards, COUNT(*) FILTER (WHERE p >= 2) AS repeat_cards,
       COUNT(*) FILTER (WHERE p >= 2) / COUNT(*) AS repeat_share
FROM per_card GROUP BY merchant_id"""

YOY_MONTHLY_GROWTH_SQL = _SILVER + "," + gold._CUBE_REPORT + """,
series AS (
  SELECT year_month, CAST(SUM(sales_amount) AS DECIMAL(30,2)) AS sales_amount,
         CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS m
  FROM cube WHERE year_month IS NOT NULL GROUP BY year_month)
SELECT a.year_month, a.sales_amount, b.sales_amount AS prior_sales,
       CASE WHEN b.sales_amount <> 0 THEN CAST(a.sales_amount AS DOUBLE) / CAST(b.sales_amount AS DOUBLE) - 1 END AS growth
FROM series a LEFT JOIN series b ON a.m = b.m + 12"""

DECLINE_RATE_BY_CITY_MONTH_SQL = _NORMALIZED + """
SELECT city_id, strftime(purchase_date, '%Y-%m') AS year_month, COUNT(*) AS purchases,
       COUNT(*) FILTER (WHERE authorized_flag = 'Y') AS authorized,
       COUNT(*) FILTER (WHERE authorized_flag = 'N') AS declined,
       CASE WHEN COUNT(*) FILTER (WHERE authorized_flag IN ('Y', 'N')) > 0
            THEN COUNT(*) FILTER (WHERE authorized_flag = 'N') / COUNT(*) FILTER (WHERE authorized_flag IN ('Y', 'N')) END
         AS decline_rate
FROM normalized WHERE purchase_date IS NOT NULL GROUP BY 1, 2"""
