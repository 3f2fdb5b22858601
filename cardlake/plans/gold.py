"""The five gold analyses and their report variants.

Each analysis is written once as a function of the silver (or report)
frame; ``rounded=True`` selects the report variant, which rounds money to
cents before ranking and changes some column types and orders.  Money is
summed exactly (see ``cardlake.functions.money``) so totals and the ranks
built on them do not depend on the partitioning.  Ties in a top-k are
broken by the remaining key, ascending with NULL last, so results repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import buckets, money
from cardlake.operators import measures
from cardlake.operators.ranking import attach_parent_totals, top_k_per_group
from cardlake.plans import layers


def _source(rows: DataFrame | measures.Totals) -> measures.Totals:
    return rows if isinstance(rows, measures.Totals) else measures.SilverTotals(rows)


def merchant_month_city_totals(rows: DataFrame | measures.Totals) -> DataFrame:
    """Sales and purchase count per month, city and merchant name."""
    cells = _source(rows).totals(["year_month", "city_id", "merchant_name"])
    return cells.select(
        "year_month", "city_id", "merchant_name",
        measures.total().alias("purchase_total"), F.col(measures.N).alias("sales_count"),
    )


def top_merchants_by_month_city(rows: DataFrame | measures.Totals, k: int = 5, *, rounded: bool = False) -> DataFrame:
    """Top ``k`` merchant names by sales per month and city.

    ``rows`` is silver (or report) rows, or a ``measures.Totals`` source.
    """
    cells = _source(rows).totals(["year_month", "city_id", "merchant_name"])
    order = [F.col("purchase_total").desc_nulls_last(), F.col("merchant_name").asc_nulls_last()]
    if not rounded:
        totals = cells.select(
            "year_month", "city_id", "merchant_name",
            measures.total().alias("purchase_total"), F.col(measures.N).alias("sales_count"),
        )
        ranked = top_k_per_group(totals, ["year_month", "city_id"], order, k)
        return ranked.select("year_month", "city_id", "merchant_name", "purchase_total", "sales_count", "rank")
    totals = cells.select(
        "year_month", "city_id", "merchant_name", measures.total_cents_double().alias("purchase_total")
    )
    ranked = top_k_per_group(totals, ["year_month", "city_id"], order, k)
    return ranked.select("merchant_name", "year_month", "city_id", "purchase_total", "rank")


def avg_sale_by_merchant_state(rows: DataFrame | measures.Totals, *, rounded: bool = False) -> DataFrame:
    """Mean purchase amount per merchant name and state, largest first."""
    cells = _source(rows).totals(["merchant_name", "state_id"])
    if rounded:
        out = cells.select("merchant_name", "state_id", money.round_cents_double(measures.mean()).alias("avg_purchase_amount"))
        return out.orderBy(F.col("avg_purchase_amount").desc_nulls_last())
    out = cells.select("merchant_name", "state_id", measures.mean().alias("avg_amount"))
    return out.orderBy(F.col("avg_amount").desc_nulls_last())


def _with_hour(rows: DataFrame | measures.Totals) -> DataFrame | measures.Totals:
    if isinstance(rows, DataFrame) and "hour" not in rows.columns:
        return rows.withColumn("hour", buckets.hour_bucket("purchase_date"))
    return rows


def top_hours_by_category(rows: DataFrame | measures.Totals, k: int = 3, *, rounded: bool = False) -> DataFrame:
    """Top ``k`` hours of day by sales per category."""
    cells = _source(_with_hour(rows)).totals(["category", "hour"])
    total = measures.total_cents() if rounded else measures.total()
    totals = cells.select("category", "hour", total.alias("total_sales"))
    ranked = top_k_per_group(
        totals, ["category"], [F.col("total_sales").desc_nulls_last(), F.col("hour").asc_nulls_last()], k
    )
    return ranked.select("category", "hour", "total_sales", "rank")


def category_city_cells(rows: DataFrame | measures.Totals) -> DataFrame:
    """Purchase counts per city, category and merchant name."""
    cells = _source(rows).totals(["city_id", "category", "merchant_name"])
    return cells.select("city_id", "category", "merchant_name", F.col(measures.N).alias("tx_count"))


def city_category_shares(rows: DataFrame | measures.Totals, *, rounded: bool = False) -> DataFrame:
    """Every merchant name's count per city and category beside the category's share of the city."""
    cells = category_city_cells(rows)
    with_totals = attach_parent_totals(
        cells,
        "tx_count",
        {"category_tx_count": ["city_id", "category"], "city_tx_total": ["city_id"]},
    )
    known_city = F.col("city_id").isNotNull()
    out = with_totals.select(
        "city_id",
        "category",
        "merchant_name",
        "tx_count",
        F.when(known_city, F.col("category_tx_count")).cast("bigint").alias("category_tx_count"),
        F.when(known_city, F.col("city_tx_total")).cast("bigint").alias("city_tx_total"),
        F.when(known_city, F.col("category_tx_count") / F.col("city_tx_total")).alias("category_share"),
    )
    if rounded:
        out = out.orderBy(
            F.col("tx_count").desc(),
            F.col("city_id").asc_nulls_first(),
            F.col("category_share").desc_nulls_last(),
        )
    return out


def sales_cube(rows: DataFrame | measures.Totals, *, rounded: bool = False) -> DataFrame:
    """Sales, count and mean installments per city, category, month and hour."""
    cells = _source(_with_hour(rows)).totals(["city_id", "category", "year_month", "hour"])
    keys = ["city_id", "category", "year_month", "hour"]
    if rounded:
        return cells.select(
            *keys,
            measures.total_cents().alias("sales_amount"),
            F.col(measures.N).alias("sales_count"),
            money.round_cents_double(measures.mean_installments()).alias("avg_installments"),
        )
    return cells.select(
        *keys,
        measures.total().alias("sales_amount"),
        F.col(measures.N).alias("sales_count"),
        measures.mean_installments().alias("avg_installments"),
    )


# Report roll-ups over the rounded sales cube --------------------------------

def top_cities(cube: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest total of the cube's rounded sales."""
    totals = cube.groupBy("city_id").agg(F.sum("sales_amount").alias("total_sales"))
    return totals.orderBy(F.col("total_sales").desc_nulls_last(), F.col("city_id").asc_nulls_last()).limit(k)


def monthly_series(cube: DataFrame) -> DataFrame:
    """Rounded sales per month, in month order with the NULL month first."""
    return (
        cube.groupBy("year_month")
        .agg(F.sum("sales_amount").alias("sales_amount"))
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def hourly_profile(cube: DataFrame) -> DataFrame:
    """Purchases and rounded sales per hour of day, in hour order with the NULL hour first."""
    return (
        cube.groupBy("hour")
        .agg(
            F.sum("sales_count").alias("total_sales_count"),
            F.sum("sales_amount").alias("total_sales_amount"),
        )
        .withColumn("hour_int", buckets.hour_number("hour"))
        .orderBy(F.col("hour_int").asc_nulls_first())
    )


# Jobs --------------------------------------------------------------------

def top_merchants_month_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold q1: five highest-grossing merchant names per month and city."""
    return top_merchants_by_month_city(layers.load_totals(spark, data_dir))


def avg_sale_merchant_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold q2: mean purchase per merchant name and state, largest first."""
    return avg_sale_by_merchant_state(layers.load_totals(spark, data_dir))


def top_hours_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold q3: three best-selling hours of day per category."""
    return top_hours_by_category(layers.load_totals(spark, data_dir))


def city_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold q4: purchase counts per city, category and merchant with category shares."""
    return city_category_shares(layers.load_totals(spark, data_dir))


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold q5: the sales cube per city, category, month and hour."""
    return sales_cube(layers.load_totals(spark, data_dir))


def top_merchants_month_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report q1: top five merchant names ranked on totals rounded to cents."""
    return top_merchants_by_month_city(layers.load_totals(spark, data_dir), rounded=True)


def avg_sale_merchant_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report q2: mean sale per merchant name and state, rounded and sorted."""
    return avg_sale_by_merchant_state(layers.load_totals(spark, data_dir), rounded=True)


def top_hours_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report q3: top three hours per category with two-place decimal totals."""
    return top_hours_by_category(layers.load_totals(spark, data_dir), rounded=True)


def city_category_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report q4: q4 ordered for reading, most purchases first."""
    return city_category_shares(layers.load_totals(spark, data_dir), rounded=True)


def sales_cube_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report q5: the cube with two-place decimal sales and rounded mean installments."""
    return sales_cube(layers.load_totals(spark, data_dir), rounded=True)


def top_cities_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cities with the highest rounded sales, where a new merchant should focus."""
    return top_cities(sales_cube(layers.load_totals(spark, data_dir), rounded=True))


def monthly_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded sales per month in month order."""
    return monthly_series(sales_cube(layers.load_totals(spark, data_dir), rounded=True))


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and rounded sales per hour of day in hour order."""
    return hourly_profile(sales_cube(layers.load_totals(spark, data_dir), rounded=True))


# Reference SQL (DuckDB dialect) for the analyses above -----------------------

_SILVER = "WITH " + layers.SILVER_SQL_CTE
_MONEY = "CAST(SUM(CAST(purchase_amount AS DECIMAL(28,6))) AS DOUBLE)"
_MONEY_CENTS = "CAST(round(SUM(CAST(purchase_amount AS DECIMAL(28,6))), 2) AS DECIMAL(20,2))"
_MEAN_CENTS = "CAST(round(CAST(avg(purchase_amount) AS DECIMAL(38,10)), 2) AS DOUBLE)"

TOP_MERCHANTS_MONTH_CITY_SQL = _SILVER + f"""
SELECT year_month, city_id, merchant_name, purchase_total, sales_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month, city_id
                               ORDER BY purchase_total DESC NULLS LAST, merchant_name ASC NULLS LAST) AS rank
  FROM (SELECT year_month, city_id, merchant_name, {_MONEY} AS purchase_total, COUNT(*) AS sales_count
        FROM silver GROUP BY ALL))
WHERE rank <= 5"""

AVG_SALE_MERCHANT_STATE_SQL = _SILVER + """
SELECT merchant_name, state_id,
       CAST(SUM(CAST(purchase_amount AS DECIMAL(28,6))) AS DOUBLE) / COUNT(purchase_amount) AS avg_amount
FROM silver GROUP BY ALL ORDER BY avg_amount DESC NULLS LAST"""

TOP_HOURS_CATEGORY_SQL = _SILVER + f"""
SELECT category, hour, total_sales, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, hour ASC NULLS LAST) AS rank
  FROM (SELECT category, hour, {_MONEY} AS total_sales FROM silver GROUP BY ALL))
WHERE rank <= 3"""

_SHARES = """
cells AS (SELECT city_id, category, merchant_name, COUNT(*) AS tx_count FROM silver GROUP BY ALL),
cat AS (SELECT city_id, category, COUNT(*) AS category_tx_count FROM silver GROUP BY ALL),
city AS (SELECT city_id, COUNT(*) AS city_tx_total FROM silver GROUP BY ALL),
shares AS (
  SELECT c.city_id, c.category, c.merchant_name, c.tx_count, k.category_tx_count, t.city_tx_total,
         k.category_tx_count / t.city_tx_total AS category_share
  FROM cells c LEFT JOIN cat k ON c.city_id = k.city_id AND c.category = k.category
  LEFT JOIN city t ON c.city_id = t.city_id)"""

CITY_CATEGORY_SHARE_SQL = _SILVER + "," + _SHARES + "\nSELECT * FROM shares"

SALES_CUBE_SQL = _SILVER + f"""
SELECT city_id, category, year_month, hour, {_MONEY} AS sales_amount, COUNT(*) AS sales_count,
       avg(installments) AS avg_installments
FROM silver GROUP BY ALL"""

TOP_MERCHANTS_MONTH_CITY_REPORT_SQL = _SILVER + f"""
SELECT merchant_name, year_month, city_id, purchase_total, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month, city_id
                               ORDER BY purchase_total DESC NULLS LAST, merchant_name ASC NULLS LAST) AS rank
  FROM (SELECT year_month, city_id, merchant_name, CAST({_MONEY_CENTS} AS DOUBLE) AS purchase_total
        FROM silver GROUP BY ALL))
WHERE rank <= 5"""

AVG_SALE_MERCHANT_STATE_REPORT_SQL = _SILVER + f"""
SELECT merchant_name, state_id, {_MEAN_CENTS} AS avg_purchase_amount
FROM silver GROUP BY ALL ORDER BY avg_purchase_amount DESC NULLS LAST"""

TOP_HOURS_CATEGORY_REPORT_SQL = _SILVER + f"""
SELECT category, hour, total_sales, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, hour ASC NULLS LAST) AS rank
  FROM (SELECT category, hour, {_MONEY_CENTS} AS total_sales FROM silver GROUP BY ALL))
WHERE rank <= 3"""

CITY_CATEGORY_SHARE_REPORT_SQL = CITY_CATEGORY_SHARE_SQL + """
ORDER BY tx_count DESC, city_id ASC NULLS FIRST, category_share DESC NULLS LAST"""

_CUBE_REPORT = f"""
cube AS (
  SELECT city_id, category, year_month, hour, {_MONEY_CENTS} AS sales_amount, COUNT(*) AS sales_count,
         CAST(round(CAST(avg(installments) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_installments
  FROM silver GROUP BY ALL)"""

SALES_CUBE_REPORT_SQL = _SILVER + "," + _CUBE_REPORT + "\nSELECT * FROM cube"

TOP_CITIES_BY_SALES_SQL = _SILVER + "," + _CUBE_REPORT + """
SELECT city_id, CAST(SUM(sales_amount) AS DECIMAL(30,2)) AS total_sales FROM cube GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, city_id ASC NULLS LAST LIMIT 5"""

MONTHLY_SALES_SERIES_SQL = _SILVER + "," + _CUBE_REPORT + """
SELECT year_month, CAST(SUM(sales_amount) AS DECIMAL(30,2)) AS sales_amount FROM cube GROUP BY ALL
ORDER BY year_month ASC NULLS FIRST"""

HOURLY_SALES_PROFILE_SQL = _SILVER + "," + _CUBE_REPORT + """
SELECT hour, SUM(sales_count) AS total_sales_count, CAST(SUM(sales_amount) AS DECIMAL(30,2)) AS total_sales_amount,
       CAST(regexp_replace(hour, '00$', '') AS INTEGER) AS hour_int
FROM cube GROUP BY ALL ORDER BY hour_int ASC NULLS FIRST"""
