"""When merchants were closed, which of one city were closed together, and who won their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import money
from cardlake.operators import cleaning
from cardlake.operators.running import running_sums
from cardlake.plans import curation, layers
from cardlake.session import shared_dir, use_utc
from cardlake.sources import tables

# Closures are compared within stretches of this many days.
STRETCH_DAYS = 30
# Tasks that share the merchants of one card.
CARD_PARTS = 8


def closures_from(history: DataFrame) -> DataFrame:
    """(merchant_id, closed_from, closed_to) for each unbroken run of closed versions; no end if still closed."""
    order = Window.partitionBy("merchant_id").orderBy(F.col("valid_from").asc_nulls_first())
    run = F.count(F.when(F.col("is_open"), 1)).over(order)
    closed = history.withColumn("_run", run).where(~F.col("is_open"))
    ended = F.count("valid_to") == F.count(F.lit(1))
    return closed.groupBy("merchant_id", "_run").agg(
        F.min("valid_from").alias("closed_from"), F.when(ended, F.max("valid_to")).alias("closed_to")
    ).drop("_run")


def closed_together_from(closures: DataFrame, cities: DataFrame, stretch_days: int = STRETCH_DAYS) -> DataFrame:
    """Pairs of closures of two merchants of one city that overlap for more than an instant.

    ``cities`` holds (merchant_id, city_id).  Every closure is listed in each
    stretch of time that it touches, but looked up only in the one where it
    starts.  So each pair meets once, where the later closure begins, and a
    city's closures are compared stretch by stretch.
    """
    placed = closures.join(cities, "merchant_id").checkpoint()
    stretch = lambda at: F.floor(F.unix_seconds(at) / (stretch_days * 86_400))
    latest = placed.agg(F.max("closed_from").alias("latest"))
    # One row: no closure has to be listed after the last one begins.
    listed = placed.join(F.broadcast(latest)).withColumn("until", F.least("closed_to", "latest"))
    columns = F.struct("merchant_id", F.col("closed_from").alias("start"), F.col("closed_to").alias("end"))
    a = listed.select("city_id", F.explode(F.sequence(stretch(F.col("closed_from")), stretch(F.col("until")))).alias("_stretch"), columns.alias("a"))
    b = placed.select("city_id", stretch(F.col("closed_from")).alias("_stretch"), columns.alias("b"))
    begun = (F.col("a.start") < F.col("b.start")) | ((F.col("a.start") == F.col("b.start")) & (F.col("a.merchant_id") < F.col("b.merchant_id")))
    lasting = F.col("a.end").isNull() | (F.col("a.end") > F.col("b.start"))
    pairs = a.join(b, ["city_id", "_stretch"]).where((F.col("a.merchant_id") != F.col("b.merchant_id")) & begun & lasting)
    return pairs.select(
        "city_id",
        F.least("a.merchant_id", "b.merchant_id").alias("merchant_id"),
        F.greatest("a.merchant_id", "b.merchant_id").alias("other_merchant_id"),
        F.col("b.start").alias("both_from"),
        F.least("a.end", "b.end").alias("both_to"),
    )


def customers_won_from(closures: DataFrame, purchases: DataFrame, card_parts: int = CARD_PARTS) -> DataFrame:
    """The merchants that won a closed merchant's customers meanwhile, and what these spent there.

    A card is won where its first purchase falls into the closure, so one row
    per card and merchant decides it.  These rows meet by card, and a busy
    card's are dealt over ``card_parts`` tasks.  What a won card spent until
    the merchant reopened is a running sum, read off at that instant; the sums
    are spread over many tasks however often a card pays at one merchant.
    """
    shared_dir(purchases.sparkSession)
    pair = ["card_id", "merchant_id"]
    rows = cleaning.well_dated(purchases).where(F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull())
    spent = rows.groupBy(*pair, F.col("purchase_date").alias("_at")).agg(*money.both_sums("purchase_amount", "_sales")).checkpoint()
    visits = spent.groupBy(*pair).agg(F.min("_at").alias("_first"))

    part = F.pmod(F.xxhash64("merchant_id"), F.lit(card_parts)).cast("int").alias("_part")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(card_parts - 1))).alias("_part")
    lost = visits.join(closures, "merchant_id").where(F.col("_first") < F.col("closed_from"))
    lost = lost.select("merchant_id", "closed_from", "closed_to", "card_id", every_part)
    met = visits.select(F.col("merchant_id").alias("other_merchant_id"), F.col("_first"), "card_id", part)
    during = (F.col("_first") >= F.col("closed_from")) & (F.col("closed_to").isNull() | (F.col("_first") < F.col("closed_to")))
    won = lost.join(met, ["card_id", "_part"]).where(during & (F.col("merchant_id") != F.col("other_merchant_id"))).drop("_part", "_first").checkpoint()

    # Reopenings come before purchases of the same instant; closures without end come last.
    ends = won.select("card_id", F.col("other_merchant_id").alias("merchant_id"), F.col("closed_to").alias("_at")).distinct()
    nothing = {"_sales": F.lit(0).cast(spent.schema["_sales"].dataType), "_sales_rest": F.lit(0.0)}
    # Only what cards spent where they were won is added up.
    spent = spent.join(ends.select(*pair).distinct(), pair, "left_semi")
    line = spent.withColumns({c: F.coalesce(c, zero) for c, zero in nothing.items()}).withColumn("_end", F.lit(False))
    line = line.unionByName(ends.withColumns(nothing).withColumn("_end", F.lit(True)))
    order = [F.col("_at").asc_nulls_last(), F.col("_end").desc()]
    summed = running_sums(line, pair, order, {"_until": "_sales", "_until_rest": "_sales_rest"}).where("_end")
    sums = summed.select("card_id", F.col("merchant_id").alias("_other"), F.col("_at").alias("_to"), "_until", "_until_rest")
    same = (won.card_id == sums.card_id) & (won.other_merchant_id == sums._other) & won.closed_to.eqNullSafe(sums._to)
    return won.join(sums, same).groupBy(won.merchant_id, "closed_from", "other_merchant_id").agg(
        F.count("*").alias("cards_won"), money.joined(F.sum("_until"), F.sum("_until_rest")).alias("sales_won")
    )


# Jobs --------------------------------------------------------------------

def merchants_closed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants of one city that were closed at the same time, and when."""
    use_utc(spark)
    merchants = tables.read_merchants(spark, tables.table_path(data_dir, tables.MERCHANTS))
    cities = merchants.where("city_id IS NOT NULL").select("merchant_id", "city_id").distinct()
    return closed_together_from(closures_from(curation.merchant_dimension_history(spark, data_dir)), cities)


def customers_won_after_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the customers of closed merchants went while these were closed."""
    use_utc(spark)
    purchases = cleaning.normalize_purchases(layers.load_first_arrivals(spark, data_dir))
    return customers_won_from(closures_from(curation.merchant_dimension_history(spark, data_dir)), purchases)
