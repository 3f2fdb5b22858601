"""What paying cards tell about merchants: shared customers, return visits and how new entrants fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import money
from cardlake.operators import cleaning
from cardlake.operators.overlap import most_similar_sets
from cardlake.operators.quantiles import exact_quantiles
from cardlake.operators.running import previous_rows
from cardlake.plans import layers
from cardlake.session import shared_dir, use_utc

_HOUR_MICROS = 3600 * 1_000_000


def merchants_sharing_cards_from(purchases: DataFrame, k: int = 5) -> DataFrame:
    """For each merchant, the ``k`` others whose paying cards overlap most with its own."""
    cards = purchases.select(F.col("merchant_id").alias("set"), F.col("card_id").alias("item"))
    return most_similar_sets(cards, k).select(
        F.col("set").alias("merchant_id"), "rank", F.col("other").alias("other_merchant_id"), F.col("shared").alias("shared_cards"), "similarity"
    )


def previous_purchases_from(purchases: DataFrame) -> DataFrame:
    """Each well-dated purchase beside the same card's previous one."""
    rows = cleaning.well_dated(purchases).where(F.col("card_id").isNotNull()).select(
        "purchase_id", "card_id", "merchant_id", "city_id", "purchase_date"
    )
    seen = previous_rows(rows, "card_id", ["purchase_date", "purchase_id"], ["purchase_id", "merchant_id", "city_id", "purchase_date"], "_previous")
    gap = F.unix_micros("purchase_date") - F.unix_micros("_previous.purchase_date")
    return seen.select(
        *rows.columns, *[F.col(f"_previous.{c}").alias(f"previous_{c}") for c in ("purchase_id", "merchant_id", "city_id")],
        (gap / F.lit(float(_HOUR_MICROS))).alias("hours_since"),
    )


def market_entry_outcomes_from(purchases: DataFrame, quiet_days: int = 180, window_days: int = 90) -> DataFrame:
    """How merchants that newly entered a city and category fared there.

    A merchant enters with its first purchase in the market.  Only entries
    with ``quiet_days`` of data before and after them count.  Sales are those
    of the first ``window_days``; an entrant still trades if it has a purchase
    in as many days after them.  Purchases are read once and only those of
    entrants are looked at again, so an established merchant's are not.
    """
    shared_dir(purchases.sparkSession)
    market = ["city_id", "category"]
    rows = cleaning.well_dated(purchases).where(F.col("merchant_id").isNotNull() & F.col("city_id").isNotNull()).select(
        "merchant_id", *market, "purchase_date", "purchase_amount"
    ).checkpoint()
    entries = rows.groupBy("merchant_id", *market).agg(F.min("purchase_date").alias("entered"), F.max("purchase_date").alias("_last")).checkpoint()
    first, last = entries.agg(F.min("entered"), F.max("_last")).first()
    days = lambda n: F.expr(f"INTERVAL {n * 24} HOURS")
    entered = F.col("entered")
    counted = entries.where((entered >= F.lit(first) + days(quiet_days)) & (entered <= F.lit(last) - days(quiet_days))).drop("_last")
    early = F.col("purchase_date") < entered + days(window_days)
    watched = rows.join(counted, ["merchant_id", *market]).where(F.col("purchase_date") < entered + days(2 * window_days))
    outcomes = watched.groupBy("merchant_id", *market).agg(
        F.coalesce(money.exact_sum(F.when(early, F.col("purchase_amount"))), F.lit(0.0)).alias("sales"),
        F.max(F.when(~early, 1)).alias("trading"),
    ).checkpoint()
    medians = exact_quantiles(outcomes, market, "sales", {"median_sales": 0.5}, "entrants")
    trading = outcomes.groupBy(*market).agg(F.count("trading").alias("still_trading"))
    return medians.join(trading, market).select(*market, "entrants", "median_sales", "still_trading")


# Jobs --------------------------------------------------------------------

def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_purchases(layers.load_first_arrivals(spark, data_dir))


def merchants_sharing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each merchant, the five others that share most of its paying cards."""
    use_utc(spark)
    return merchants_sharing_cards_from(layers.load_first_arrivals(spark, data_dir))


def previous_purchase_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purchase, the same card's previous one and how long ago it was."""
    shared_dir(spark)
    return previous_purchases_from(_purchases(spark, data_dir))


def market_entry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entrants per city and category, their median first sales and how many kept trading."""
    return market_entry_outcomes_from(_purchases(spark, data_dir))


# Reference SQL (DuckDB dialect) ---------------------------------------------

MERCHANTS_SHARING_CARDS_SQL = """
WITH firsts AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY received_at) = 1),
cards AS (SELECT DISTINCT merchant_id AS m, card_id AS c FROM firsts WHERE merchant_id IS NOT NULL AND card_id IS NOT NULL),
sizes AS (SELECT m, count(*) AS n FROM cards GROUP BY m),
shared AS (SELECT a.m, b.m AS o, count(*) AS k FROM cards a JOIN cards b ON a.c = b.c AND a.m <> b.m GROUP BY a.m, b.m),
scored AS (
  SELECT shared.m, o, k, k / (s.n + t.n - k) AS similarity
  FROM shared JOIN sizes s ON s.m = shared.m JOIN sizes t ON t.m = shared.o)
SELECT m AS merchant_id, row_number() OVER (PARTITION BY m ORDER BY similarity DESC, o) AS rank, o AS other_merchant_id, k AS shared_cards,
       similarity
FROM scored QUALIFY rank <= 5"""

_WELL_DATED = "WITH " + layers.FIRST_ARRIVALS_SQL_CTE + """,
dated AS (
  SELECT * FROM normalized
  WHERE purchase_date <= received_at AND purchase_date >= received_at - INTERVAL 8760 HOURS)"""

PREVIOUS_PURCHASE_BY_CARD_SQL = _WELL_DATED + """
SELECT purchase_id, card_id, merchant_id, city_id, purchase_date, lag(purchase_id) OVER w AS previous_purchase_id,
       lag(merchant_id) OVER w AS previous_merchant_id, lag(city_id) OVER w AS previous_city_id,
       (epoch_us(purchase_date) - epoch_us(lag(purchase_date) OVER w)) / 3.6e9 AS hours_since
FROM dated WHERE card_id IS NOT NULL WINDOW w AS (PARTITION BY card_id ORDER BY purchase_date, purchase_id)"""

MARKET_ENTRY_OUTCOMES_SQL = _WELL_DATED + """,
rows_ AS (SELECT * FROM dated WHERE merchant_id IS NOT NULL AND city_id IS NOT NULL),
span AS (SELECT min(purchase_date) AS f, max(purchase_date) AS l FROM rows_),
entries AS (
  SELECT merchant_id, city_id, category, min(purchase_date) AS e FROM rows_ GROUP BY ALL
  HAVING e >= (SELECT f FROM span) + INTERVAL 4320 HOURS AND e <= (SELECT l FROM span) - INTERVAL 4320 HOURS),
outcomes AS (
  SELECT merchant_id, city_id, category,
         COALESCE(sum(purchase_amount) FILTER (WHERE purchase_date < e + INTERVAL 2160 HOURS), 0) AS sales,
         bool_or(purchase_date >= e + INTERVAL 2160 HOURS AND purchase_date < e + INTERVAL 4320 HOURS) AS trading
  FROM rows_ JOIN entries USING (merchant_id, city_id, category) GROUP BY ALL)
SELECT city_id, category, count(*) AS entrants, median(sales) AS median_sales, count(*) FILTER (WHERE trading) AS still_trading
FROM outcomes GROUP BY ALL"""
