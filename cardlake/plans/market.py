"""Market structure: demand by state, city and category, merchant concentration and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import buckets, money
from cardlake.functions.parsing import UNKNOWN_CATEGORY
from cardlake.operators import cleaning, measures
from cardlake.operators.quantiles import exact_quantiles
from cardlake.operators.ranking import top_k_per_group
from cardlake.operators.running import running_sums
from cardlake.plans import gold, layers
from cardlake.session import shared_dir
from cardlake.sources import tables


def category_mix_by_state_from(silver: DataFrame) -> DataFrame:
    """Purchases per state split into A, B, C, unknown and other categories, in one pass."""
    cat = F.col("category")
    known = cat.isin("A", "B", "C", UNKNOWN_CATEGORY)
    return silver.groupBy("state_id").agg(
        F.count(F.when(cat == "A", 1)).alias("cat_a"),
        F.count(F.when(cat == "B", 1)).alias("cat_b"),
        F.count(F.when(cat == "C", 1)).alias("cat_c"),
        F.count(F.when(cat == UNKNOWN_CATEGORY, 1)).alias("cat_unknown"),
        F.count(F.when(~known, 1)).alias("cat_other"),
    )


def sales_rollup_from(silver: DataFrame) -> DataFrame:
    """Sales per (city, category) with city subtotals and a grand total, told apart by ``level``.

    Purchases are added up per city and category once; the levels above come from these sums.
    """
    cells = silver.groupBy("city_id", "category").agg(*measures.partial_measures())
    merged = cells.rollup("city_id", "category").agg(F.grouping_id().alias("_gid"), *measures.merged_measures())
    rolled = merged.withColumns({"purchases": F.coalesce(measures.N, F.lit(0)), "sales": measures.total()})
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select("city_id", "category", level.alias("level"), "purchases", "sales")


def installment_profile_from(silver: DataFrame) -> DataFrame:
    """Per category: installment purchase share, mean installments and installment sales."""
    flagged = F.col("is_installment") == 1
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("purchases"),
        (F.count(F.when(flagged, 1)) / F.count(F.lit(1))).alias("installment_share"),
        F.avg("installments").alias("avg_installments"),
        F.coalesce(money.exact_sum(F.when(flagged, F.col("purchase_amount"))), F.lit(0.0)).alias("installment_sales"),
    )


def refund_share_from(purchases: DataFrame, merchants: DataFrame, *, broadcast_names: bool = False) -> DataFrame:
    """Per merchant name: refunds (negative amounts), what they take back and their share.

    Purchases are added up per merchant id before ids are named.
    """
    refund = F.col("purchase_amount") < 0
    per_id = purchases.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(refund, 1)).alias("_refunds"),
        *money.both_sums(F.when(refund, F.col("purchase_amount")), "_s"),
    )
    named = cleaning.attach_merchant_names(per_id, merchants, broadcast_names=broadcast_names)
    return named.groupBy("merchant_name").agg(
        F.sum("_n").alias("purchases"),
        F.sum("_refunds").alias("refunds"),
        money.joined(F.sum("_s"), F.sum("_s_rest")).alias("refund_amount"),
        (F.sum("_refunds") / F.sum("_n")).alias("refund_share"),
    )


def median_amount_by_city_from(silver: DataFrame) -> DataFrame:
    """Exact quartiles and median of purchase amounts per city."""
    q = exact_quantiles(silver, ["city_id"], "purchase_amount", {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return q.select("city_id", "n", "p25", "median", "p75")


def pareto_merchants_from(rows: DataFrame | measures.Totals, share: float = 0.8) -> DataFrame:
    """Per city, the leading merchants that together make ``share`` of its sales.

    Totals stay decimal through the running sum so the cut-off does not
    depend on summation order; what decimals cannot hold runs beside them.
    """
    source = rows if isinstance(rows, measures.Totals) else measures.SilverTotals(rows)
    cells = source.totals(["city_id", "merchant_name"])
    totals = cells.where(F.col("city_id").isNotNull() & (F.col(measures.KNOWN) > 0)).select(
        "city_id", "merchant_name", measures.total().alias("total"),
        F.coalesce(F.col(measures.SUM), F.lit(0).cast("decimal(38,6)")).alias("_t"), F.coalesce(measures.BIG, F.lit(0.0)).alias("_rest"),
    )
    order = [F.col("total").desc(), F.col("_t").desc(), F.col("merchant_name").asc_nulls_last()]
    sums = {"_cum": "_t", "_cum_rest": "_rest", "position": "_one"}
    ranked = running_sums(totals.withColumn("_one", F.lit(1)), ["city_id"], order, sums)
    city_totals = totals.groupBy("city_id").agg(F.sum("_t").alias("_city"), F.sum("_rest").alias("_city_rest"))
    ranked = ranked.join(city_totals, "city_id").withColumn("position", F.col("position").cast("int"))
    city = money.joined(F.col("_city"), F.col("_city_rest"))
    # Decimals decide unless amounts beyond them play a part.
    exact = (F.col("_cum") - F.col("_t")) < F.col("_city") * F.lit(share).cast("decimal(10,6)")
    rounded = money.joined(F.col("_cum") - F.col("_t"), F.col("_cum_rest") - F.col("_rest")) < city * share
    kept = ranked.where((city > 0) & F.when(F.col("_city_rest") == 0, exact).otherwise(rounded))
    return kept.select(
        "city_id", "merchant_name", "total", "position",
        (money.joined(F.col("_cum"), F.col("_cum_rest")) / city).alias("cumulative_share"),
    )


def city_sales_drivers_from(purchases: DataFrame) -> DataFrame:
    """Per city: sales as merchants x purchases per merchant x the mean amount of its category mix x its own price level.

    Purchases are added up per city, category and merchant once; what a
    category's purchases cost on average over all cities comes from these sums.
    """
    rows = purchases.where(F.col("merchant_id").isNotNull() & F.col("purchase_amount").isNotNull())
    cells = rows.groupBy("city_id", "category", "merchant_id").agg(
        F.count(F.lit(1)).alias("_n"), *money.both_sums("purchase_amount", "_s")
    ).checkpoint()
    usual = cells.groupBy("category").agg((money.joined(F.sum("_s"), F.sum("_s_rest")) / F.sum("_n")).alias("_usual"))
    mixed = F.sum(F.col("_n") * F.col("_usual"))
    per_merchant = cells.join(usual, "category").groupBy("city_id", "merchant_id").agg(
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.sum("_s_rest").alias("_s_rest"), mixed.alias("_mixed")
    )
    cities = per_merchant.groupBy("city_id").agg(
        money.joined(F.sum("_s"), F.sum("_s_rest")).alias("sales"), F.count(F.lit(1)).alias("merchants"),
        F.sum("_n").alias("_n"), F.sum("_mixed").alias("_mixed"),
    )
    mix = F.col("_mixed") / F.col("_n")
    return cities.select(
        "city_id", "sales", "merchants", (F.col("_n") / F.col("merchants")).alias("purchases_per_merchant"), mix.alias("mix_amount"),
        F.when(mix != 0, F.col("sales") / F.col("_n") / mix).alias("ticket_index"),
    )


def market_concentration_from(shares: DataFrame) -> DataFrame:
    """Per city and category: purchases, merchants, Herfindahl index and leader share."""
    rows = shares.where(F.col("city_id").isNotNull())
    per_market = rows.groupBy("city_id", "category").agg(
        F.sum("tx_count").alias("purchases"),
        F.count(F.lit(1)).alias("merchants"),
        F.sum(F.col("tx_count").cast("double") * F.col("tx_count")).alias("_sq"),
        F.max("tx_count").alias("_top"),
    )
    p = F.col("purchases").cast("double")
    return per_market.select(
        "city_id",
        "category",
        F.col("purchases").cast("bigint").alias("purchases"),
        "merchants",
        (F.col("_sq").cast("double") / (p * p)).alias("hhi"),
        (F.col("_top") / p).alias("top_share"),
    )


def city_share_of_state_from(silver: DataFrame) -> DataFrame:
    """Each city's share of its state's sales."""
    rows = silver.where(
        F.col("purchase_amount").isNotNull() & F.col("city_id").isNotNull() & F.col("state_id").isNotNull()
    )
    cities = rows.groupBy("state_id", "city_id").agg(*money.both_sums("purchase_amount", "_c"))
    states = cities.groupBy("state_id").agg(F.sum("_c").alias("_s"), F.sum("_c_rest").alias("_s_rest"))
    city, state = money.joined(F.col("_c"), F.col("_c_rest")), money.joined(F.col("_s"), F.col("_s_rest"))
    joined = cities.join(states, "state_id")
    return joined.select(
        "state_id",
        "city_id",
        city.alias("city_sales"),
        state.alias("state_sales"),
        F.when(state != 0, city / state).alias("share"),
    )


def merchant_rank_movement_from(rows: DataFrame | measures.Totals, k: int = 5) -> DataFrame:
    """Top-``k`` merchants per month and city with their rank change since the previous month."""
    totals = gold.merchant_month_city_totals(rows).where(F.col("year_month").isNotNull())
    ranked = top_k_per_group(
        totals,
        ["year_month", "city_id"],
        [F.col("purchase_total").desc_nulls_last(), F.col("merchant_name").asc_nulls_last()],
        k,
    ).withColumn("_m", buckets.month_index("year_month"))
    prev = ranked.select(
        F.col("city_id").alias("_pc"),
        F.col("merchant_name").alias("_pn"),
        (F.col("_m") + 1).alias("_pm"),
        F.col("rank").alias("prev_rank"),
    )
    cond = (
        ranked["city_id"].eqNullSafe(prev["_pc"])
        & ranked["merchant_name"].eqNullSafe(prev["_pn"])
        & (ranked["_m"] == prev["_pm"])
    )
    joined = ranked.join(prev, cond, "left")
    return joined.select(
        "year_month",
        "city_id",
        "merchant_name",
        "purchase_total",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
    )


# Jobs --------------------------------------------------------------------

def category_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per state with one column per category."""
    return category_mix_by_state_from(layers.load_sales(spark, data_dir))


def sales_rollup_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per city and category with subtotals and a grand total."""
    return sales_rollup_from(layers.load_sales(spark, data_dir))


def installment_profile_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each category sells on installments."""
    return installment_profile_from(layers.load_sales(spark, data_dir))


def refund_share_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund counts, amounts and shares per merchant name."""
    merchants = tables.read_merchants(spark, tables.table_path(data_dir, tables.MERCHANTS))
    fits = layers.merchant_list_fits(spark, merchants)
    return refund_share_from(layers.load_normalized(spark, data_dir), merchants, broadcast_names=fits)


def median_amount_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical ticket per city: exact median and quartiles."""
    return median_amount_by_city_from(layers.load_sales(spark, data_dir))


def pareto_merchants_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the leading merchants making 80% of its sales."""
    return pareto_merchants_from(layers.load_totals(spark, data_dir))


def city_sales_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives each city's sales, from every purchase counted once."""
    shared_dir(spark)
    return city_sales_drivers_from(cleaning.normalize_purchases(layers.load_first_arrivals(spark, data_dir)))


def market_concentration_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration of each city and category market among merchants."""
    return market_concentration_from(gold.category_city_cells(layers.load_totals(spark, data_dir)))


def city_share_of_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's share of its state's sales."""
    return city_share_of_state_from(layers.load_sales(spark, data_dir))


def merchant_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top merchants per month and city with their rank movement."""
    return merchant_rank_movement_from(layers.load_totals(spark, data_dir))


# Reference SQL (DuckDB dialect) ---------------------------------------------

_SILVER = "WITH " + layers.SILVER_SQL_CTE
_MONEY = "CAST(SUM(CAST(purchase_amount AS DECIMAL(28,6))) AS DOUBLE)"

CATEGORY_MIX_BY_STATE_SQL = _SILVER + """
SELECT state_id,
  COUNT(*) FILTER (WHERE category = 'A') AS cat_a,
  COUNT(*) FILTER (WHERE category = 'B') AS cat_b,
  COUNT(*) FILTER (WHERE category = 'C') AS cat_c,
  COUNT(*) FILTER (WHERE category = 'Unknown category') AS cat_unknown,
  COUNT(*) FILTER (WHERE category NOT IN ('A', 'B', 'C', 'Unknown category')) AS cat_other
FROM silver GROUP BY state_id"""

SALES_ROLLUP_CITY_CATEGORY_SQL = _SILVER + f"""
SELECT city_id, category, CAST(CASE grouping(city_id, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       COUNT(*) AS purchases, {_MONEY} AS sales
FROM silver GROUP BY ROLLUP (city_id, category)"""

INSTALLMENT_PROFILE_BY_CATEGORY_SQL = _SILVER + """
SELECT category, COUNT(*) AS purchases,
       COUNT(*) FILTER (WHERE is_installment = 1) / COUNT(*) AS installment_share,
       avg(installments) AS avg_installments,
       COALESCE(CAST(SUM(CAST(purchase_amount AS DECIMAL(28,6))) FILTER (WHERE is_installment = 1) AS DOUBLE), 0.0)
         AS installment_sales
FROM silver GROUP BY category"""

REFUND_SHARE_BY_MERCHANT_SQL = _SILVER + """
SELECT merchant_name, COUNT(*) AS purchases, COUNT(*) FILTER (WHERE purchase_amount < 0) AS refunds,
       COALESCE(CAST(SUM(CAST(purchase_amount AS DECIMAL(28,6))) FILTER (WHERE purchase_amount < 0) AS DOUBLE), 0.0)
         AS refund_amount,
       COUNT(*) FILTER (WHERE purchase_amount < 0) / COUNT(*) AS refund_share
FROM silver GROUP BY merchant_name"""

MEDIAN_AMOUNT_BY_CITY_SQL = _SILVER + """
SELECT city_id, COUNT(purchase_amount) AS n,
       quantile_cont(purchase_amount, 0.25) AS p25, quantile_cont(purchase_amount, 0.5) AS median,
       quantile_cont(purchase_amount, 0.75) AS p75
FROM silver WHERE purchase_amount IS NOT NULL GROUP BY city_id"""

PARETO_MERCHANTS_BY_CITY_SQL = _SILVER + """,
totals AS (
  SELECT city_id, merchant_name, SUM(CAST(purchase_amount AS DECIMAL(28,6))) AS total
  FROM silver WHERE city_id IS NOT NULL AND purchase_amount IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER w AS position, SUM(total) OVER w AS cum,
         SUM(total) OVER (PARTITION BY city_id) AS city_total
  FROM totals
  WINDOW w AS (PARTITION BY city_id ORDER BY total DESC, merchant_name ASC NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT city_id, merchant_name, CAST(total AS DOUBLE) AS total, CAST(position AS INTEGER) AS position,
       CAST(cum AS DOUBLE) / CAST(city_total AS DOUBLE) AS cumulative_share
FROM ranked WHERE city_total > 0 AND cum - total < city_total * 0.8"""

CITY_SALES_DRIVERS_SQL = "WITH " + layers.FIRST_ARRIVALS_SQL_CTE + """,
rows_ AS (SELECT * FROM normalized WHERE merchant_id IS NOT NULL AND purchase_amount IS NOT NULL),
usual AS (SELECT category, avg(purchase_amount) AS usual FROM rows_ GROUP BY category),
cities AS (
  SELECT city_id, sum(purchase_amount) AS sales, count(DISTINCT merchant_id) AS merchants, count(*) AS n, avg(usual) AS mix_amount
  FROM rows_ JOIN usual USING (category) GROUP BY city_id)
SELECT city_id, sales, merchants, n / merchants AS purchases_per_merchant, mix_amount,
       CASE WHEN mix_amount <> 0 THEN sales / n / mix_amount END AS ticket_index FROM cities"""

MARKET_CONCENTRATION_CITY_CATEGORY_SQL = _SILVER + "," + gold._SHARES + """
SELECT city_id, category, SUM(tx_count) AS purchases, COUNT(*) AS merchants,
       SUM(tx_count * tx_count) / (SUM(tx_count) * SUM(tx_count)) AS hhi,
       MAX(tx_count) / SUM(tx_count) AS top_share
FROM shares WHERE city_id IS NOT NULL GROUP BY ALL"""

CITY_SHARE_OF_STATE_SQL = _SILVER + """,
cities AS (
  SELECT state_id, city_id, SUM(CAST(purchase_amount AS DECIMAL(28,6))) AS c FROM silver
  WHERE purchase_amount IS NOT NULL AND city_id IS NOT NULL AND state_id IS NOT NULL GROUP BY ALL)
SELECT state_id, city_id, CAST(c AS DOUBLE) AS city_sales, CAST(SUM(c) OVER (PARTITION BY state_id) AS DOUBLE) AS state_sales,
       CASE WHEN SUM(c) OVER (PARTITION BY state_id) <> 0
            THEN CAST(c AS DOUBLE) / CAST(SUM(c) OVER (PARTITION BY state_id) AS DOUBLE) END AS share
FROM cities"""

MERCHANT_RANK_MOVEMENT_SQL = _SILVER + f""",
ranked AS (
  SELECT *, CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS m
  FROM (SELECT *, CAST(row_number() OVER (PARTITION BY year_month, city_id
                  ORDER BY purchase_total DESC NULLS LAST, merchant_name ASC NULLS LAST) AS INTEGER) AS rank
        FROM (SELECT year_month, city_id, merchant_name, {_MONEY} AS purchase_total
              FROM silver WHERE year_month IS NOT NULL GROUP BY ALL))
  WHERE rank <= 5)
SELECT a.year_month, a.city_id, a.merchant_name, a.purchase_total, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM ranked a LEFT JOIN ranked b
  ON a.city_id IS NOT DISTINCT FROM b.city_id AND a.merchant_name IS NOT DISTINCT FROM b.merchant_name AND a.m = b.m + 1"""
