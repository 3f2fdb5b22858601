"""Advice for a new merchant: where, what, when and at which hours to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import buckets, money
from cardlake.operators import cleaning
from cardlake.operators.hours import opening_window
from cardlake.operators.ranking import top_k_per_group
from cardlake.plans import gold, layers
from cardlake.session import shared_dir


def popular_merchant_cities_from(cells: DataFrame, n: int = 10) -> DataFrame:
    """Purchase counts per city of the ``n`` merchant names with most purchases.

    The leaders are at most ``n`` names, so the semi-join broadcasts a list
    whose size is bounded by the parameter, not by the data.
    """
    popularity = (
        cells.where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(F.sum("tx_count").alias("_popularity"))
    )
    leaders = popularity.orderBy(F.col("_popularity").desc(), F.col("merchant_name").asc()).limit(n)
    rows = cells.join(F.broadcast(leaders.select("merchant_name")), on="merchant_name", how="left_semi")
    return rows.groupBy("city_id").agg(
        F.countDistinct("merchant_name").alias("merchant_count"),
        F.sum("tx_count").alias("tx_count"),
    )


def city_category_association_from(silver: DataFrame) -> DataFrame:
    """Chi-square statistic and Cramer's V between city and category over all purchases.

    Counts are aggregated per (city, category) first; the marginal totals
    are then joined back to those few cells, so the statistic costs one
    pass over the purchases.
    """
    cells = (
        silver.where(F.col("city_id").isNotNull())
        .groupBy("city_id", "category")
        .agg(F.count(F.lit(1)).alias("o"))
    )
    rows = cells.groupBy("city_id").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("category").agg(F.sum("o").alias("c"))
    terms = cells.join(rows, "city_id").join(cols, "category")
    stats = terms.agg(
        F.sum("o").cast("bigint").alias("n"),
        F.sum(F.col("o").cast("double") * F.col("o") / (F.col("r").cast("double") * F.col("c"))).alias("_s"),
        F.countDistinct("city_id").alias("_r"),
        F.countDistinct("category").alias("_c"),
    )
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    chi2 = F.when(n > 0, n * (F.col("_s") - 1))
    dof = F.least(F.col("_r"), F.col("_c")) - 1
    return stats.select(
        n.alias("n"),
        chi2.alias("chi2"),
        F.when((n > 0) & (dof > 0), F.sqrt(F.greatest(chi2, F.lit(0.0)) / (n * dof))).alias("cramers_v"),
    )


def category_advice_from(silver: DataFrame, k: int = 1) -> DataFrame:
    """Per city, the ``k`` categories with the highest share of its purchases (ties by name)."""
    counts = (
        silver.where(F.col("city_id").isNotNull())
        .groupBy("city_id", "category")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    totals = counts.groupBy("city_id").agg(F.sum("_n").alias("_t"))
    shares = counts.join(totals, "city_id").select(
        "city_id", "category", (F.col("_n") / F.col("_t")).alias("category_share")
    )
    ranked = top_k_per_group(
        shares, ["city_id"], [F.col("category_share").desc(), F.col("category").asc()], k
    )
    return ranked.select("city_id", "category", "category_share", "rank")


def seasonality_from(series: DataFrame) -> DataFrame:
    """Mean monthly sales per calendar month across the years it appears, ranked."""
    months = series.where(F.col("year_month").isNotNull() & F.col("sales_amount").isNotNull())
    per_month = months.groupBy(F.substring("year_month", 6, 2).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("years"),
        F.avg(F.col("sales_amount").cast("double")).alias("avg_sales"),
    )
    ranked = top_k_per_group(
        per_month.withColumn("_all", F.lit(0)),
        ["_all"],
        [F.col("avg_sales").desc(), F.col("month").asc()],
        12,
    )
    return ranked.select("month", "years", "avg_sales", "rank")


def opening_hours_from(profile: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Shortest run of consecutive hours (wrapping midnight) holding ``coverage`` of dated purchases."""
    counts = profile.where(F.col("hour_int").isNotNull()).withColumn("_g", F.lit(0))
    return opening_window(counts, ["_g"], "hour_int", "total_sales_count", coverage).drop("_g")


def opening_hours_by_city_from(silver: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The opening-hours window per city from its hourly purchase counts."""
    counts = (
        silver.where(F.col("city_id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("city_id", buckets.hour_number("hour").alias("_h"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return opening_window(counts, ["city_id"], "_h", "_n", coverage)


def city_advice_backtest_from(purchases: DataFrame, k: int = 5, history_months: int = 12, horizon_months: int = 6) -> DataFrame:
    """How the ``k`` best-selling cities of each month's past did in the ``horizon_months`` from that month on.

    Months with less than ``history_months`` before them or an unfinished
    horizon give no advice.  Purchases are read once, into sums per city,
    merchant and month; all else works on these.  A city without sales ranks
    with 0, and only cities that have traded by then are ranked.
    """
    shared_dir(purchases.sparkSession)
    month = (F.year("purchase_date") * 12 + F.month("purchase_date") - 1).alias("_month")
    rows = cleaning.well_dated(purchases).where(F.col("city_id") != -1)
    cells = rows.groupBy("city_id", "merchant_id", month).agg(*money.both_sums("purchase_amount", "_sales")).checkpoint()
    monthly = cells.groupBy("city_id", "_month").agg(F.sum("_sales").alias("_sales"), F.sum("_sales_rest").alias("_sales_rest"))
    first, last = cells.agg(F.min("_month"), F.max("_month")).first()

    # Every month from which a city's first purchase can be seen, whether or not it sold anything then.
    listed = F.sequence(F.min("_month") - (horizon_months - 1), F.lit(last))
    calendar = monthly.groupBy("city_id").agg(F.min("_month").alias("_first"), listed.alias("_months"))
    calendar = calendar.select("city_id", "_first", F.explode("_months").alias("_month")).join(monthly, ["city_id", "_month"], "left")
    order = Window.partitionBy("city_id").orderBy("_month")
    sales = lambda span: money.joined(F.sum("_sales").over(span), F.sum("_sales_rest").over(span))
    scored = calendar.select(
        "city_id", "_first", "_month",
        sales(order.rangeBetween(Window.unboundedPreceding, -1)).alias("_past_sales"),
        sales(order.rangeBetween(0, horizon_months - 1)).alias("next_sales"),
    ).where((F.col("_month") >= F.lit(first) + history_months) & (F.col("_month") <= F.lit(last) - (horizon_months - 1)))
    place = F.row_number().over(Window.partitionBy("_month").orderBy(F.col("next_sales").desc(), "city_id"))
    ranked = scored.withColumn("next_rank", place).where(F.col("_first") < F.col("_month"))
    advised = top_k_per_group(ranked, ["_month"], [F.col("_past_sales").desc(), F.col("city_id").asc()], k).checkpoint()

    # A merchant trading in a month counts for each advice whose horizon holds that month.
    advice_months = F.explode(F.sequence(F.col("_month") - (horizon_months - 1), F.col("_month"))).alias("_month")
    traders = cells.where(F.col("merchant_id").isNotNull()).select("city_id", "merchant_id", advice_months)
    traders = traders.join(advised.select("city_id", "_month"), ["city_id", "_month"], "left_semi").distinct()
    merchants = traders.groupBy("city_id", "_month").agg(F.count("*").alias("_merchants"))
    year, month_of_year = F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1
    return advised.join(merchants, ["city_id", "_month"], "left").select(
        F.format_string("%04d-%02d", year, month_of_year).alias("advice_month"), "city_id", "rank", "next_sales", "next_rank",
        (F.col("next_sales") / F.col("_merchants")).alias("next_sales_per_merchant"),
    )


# Jobs --------------------------------------------------------------------

def popular_merchant_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ten most popular merchant names trade."""
    return popular_merchant_cities_from(gold.category_city_cells(layers.load_totals(spark, data_dir)))


def city_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly city and category are associated (chi-square, Cramer's V)."""
    return city_category_association_from(layers.load_sales(spark, data_dir))


def category_advice_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category to sell in each city."""
    return category_advice_from(layers.load_sales(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months ranked by mean sales across years."""
    return seasonality_from(gold.monthly_sales_series(spark, data_dir))


def opening_hours_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended opening and closing hours covering 80% of dated purchases."""
    return opening_hours_from(gold.hourly_sales_profile(spark, data_dir))


def opening_hours_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended opening hours per city."""
    return opening_hours_by_city_from(layers.load_sales(spark, data_dir))


def backtest_city_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the five best-selling cities of the past went on to sell, month by month."""
    return city_advice_backtest_from(cleaning.normalize_purchases(layers.load_first_arrivals(spark, data_dir)))


# Reference SQL (DuckDB dialect) ---------------------------------------------

_SILVER = "WITH " + layers.SILVER_SQL_CTE

POPULAR_MERCHANT_CITIES_SQL = _SILVER + "," + gold._SHARES + """,
leaders AS (
  SELECT merchant_name FROM shares WHERE merchant_name IS NOT NULL GROUP BY merchant_name
  ORDER BY SUM(tx_count) DESC, merchant_name ASC LIMIT 10)
SELECT city_id, COUNT(DISTINCT merchant_name) AS merchant_count, SUM(tx_count) AS tx_count
FROM shares WHERE merchant_name IN (SELECT merchant_name FROM leaders) GROUP BY city_id"""

CATEGORY_ADVICE_PER_CITY_SQL = _SILVER + "," + gold._SHARES + """
SELECT city_id, category, category_share, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY category_share DESC, category ASC) AS rank
  FROM (SELECT DISTINCT city_id, category, category_share FROM shares WHERE city_id IS NOT NULL))
WHERE rank <= 1"""

CITY_CATEGORY_ASSOCIATION_SQL = _SILVER + """,
cells AS (SELECT city_id, category, COUNT(*) AS o FROM silver WHERE city_id IS NOT NULL GROUP BY ALL),
terms AS (
  SELECT o, SUM(o) OVER (PARTITION BY city_id) AS r, SUM(o) OVER (PARTITION BY category) AS c, city_id, category
  FROM cells),
stats AS (
  SELECT SUM(o) AS n, SUM(o * o / (r * c)) AS s, COUNT(DISTINCT city_id) AS rr, COUNT(DISTINCT category) AS cc
  FROM terms)
SELECT CAST(COALESCE(n, 0) AS BIGINT) AS n, n * (s - 1) AS chi2,
       CASE WHEN n > 0 AND least(rr, cc) > 1 THEN sqrt(greatest(n * (s - 1), 0) / (n * (least(rr, cc) - 1))) END AS cramers_v
FROM stats"""

MONTHLY_SEASONALITY_SQL = _SILVER + "," + gold._CUBE_REPORT + """,
series AS (SELECT year_month, SUM(sales_amount) AS sales_amount FROM cube GROUP BY ALL),
per_month AS (
  SELECT CAST(substr(year_month, 6, 2) AS INTEGER) AS month, COUNT(*) AS years,
         avg(CAST(sales_amount AS DOUBLE)) AS avg_sales
  FROM series WHERE year_month IS NOT NULL AND sales_amount IS NOT NULL GROUP BY 1)
SELECT month, years, avg_sales, CAST(row_number() OVER (ORDER BY avg_sales DESC, month ASC) AS INTEGER) AS rank
FROM per_month"""

_WINDOW_SEARCH = """
candidates AS (
  SELECT g.*, s.s AS start, l.l AS len,
    (SELECT COALESCE(SUM(h.n), 0) FROM hourly h
      WHERE h.g IS NOT DISTINCT FROM g.g AND ((h.hr - s.s + 24) % 24) < l.l) AS cnt
  FROM totals g, range(24) s(s), range(1, 25) l(l)),
best AS (
  SELECT * FROM candidates WHERE cnt >= total * 0.8
  QUALIFY row_number() OVER (PARTITION BY g ORDER BY len, cnt DESC, start) = 1)"""

OPENING_HOURS_BY_CITY_SQL = _SILVER + """,
hourly AS (
  SELECT city_id AS g, CAST(substr(hour, 1, 2) AS INTEGER) AS hr, COUNT(*) AS n FROM silver
  WHERE city_id IS NOT NULL AND hour IS NOT NULL GROUP BY ALL),
totals AS (SELECT g, SUM(n) AS total FROM hourly GROUP BY g),""" + _WINDOW_SEARCH + """
SELECT g AS city_id, CAST(start AS INTEGER) AS open_hour, CAST((start + len) % 24 AS INTEGER) AS close_hour,
       cnt / total AS share
FROM best"""

OPENING_HOURS_WINDOW_SQL = _SILVER + """,
hourly AS (
  SELECT 0 AS g, CAST(substr(hour, 1, 2) AS INTEGER) AS hr, COUNT(*) AS n FROM silver
  WHERE hour IS NOT NULL GROUP BY ALL),
totals AS (SELECT g, SUM(n) AS total FROM hourly GROUP BY g),""" + _WINDOW_SEARCH + """
SELECT CAST(start AS INTEGER) AS open_hour, CAST((start + len) % 24 AS INTEGER) AS close_hour, cnt / total AS share
FROM best"""

BACKTEST_CITY_ADVICE_SQL = "WITH " + layers.FIRST_ARRIVALS_SQL_CTE + """,
dated AS (
  SELECT city_id, merchant_id, purchase_amount AS amount, date_trunc('month', purchase_date) AS month FROM normalized
  WHERE city_id <> -1 AND purchase_date <= received_at AND purchase_date >= received_at - INTERVAL 8760 HOURS),
months AS (
  SELECT unnest(generate_series(min(month) + INTERVAL 12 MONTHS, max(month) - INTERVAL 5 MONTHS, INTERVAL 1 MONTH)) AS m FROM dated),
sales AS (
  SELECT m, city_id, bool_or(month < m) AS seen,
         COALESCE(sum(amount) FILTER (WHERE month < m), 0) AS past,
         COALESCE(sum(amount) FILTER (WHERE month >= m), 0) AS next_sales,
         count(DISTINCT merchant_id) FILTER (WHERE month >= m) AS merchants
  FROM months JOIN dated ON month < m + INTERVAL 6 MONTHS GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY next_sales DESC, city_id) AS next_rank FROM sales)
SELECT strftime(m, '%Y-%m') AS advice_month, city_id, row_number() OVER (PARTITION BY m ORDER BY past DESC, city_id) AS rank,
       next_sales, next_rank, next_sales / nullif(merchants, 0) AS next_sales_per_merchant
FROM placed WHERE seen QUALIFY rank <= 5"""
