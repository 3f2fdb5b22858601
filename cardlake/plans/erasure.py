"""Erasing card holders from every layer of a stored lake.

The rows that stay are first written aside as the new bronze.  Only then are
the layers replaced, each from the one before it.  If the job stops, a lake
whose new bronze was complete is finished by the next call, and any other lake
is still as it was.  The copy aside never holds an erased row, and is emptied
at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import cleaning
from cardlake.plans import layers, stages
from cardlake.session import use_utc
from cardlake.sources import catalog, sinks
from cardlake.streaming.feeds import read_if_present


def _aside(lake_root: str) -> tuple[str, str]:
    """Folders of the new bronze and of the note that it is complete."""
    root = f"{lake_root.rstrip('/')}/_erasing"
    return f"{root}/bronze", f"{root}/state"


def _note(spark: SparkSession, path: str, complete: bool) -> None:
    sinks.overwrite_parquet(spark.range(1).select(F.lit(complete).alias("complete")), path)


def _split(rows: DataFrame, requests: DataFrame, how: str) -> DataFrame:
    """The rows of the requested cards (``left_semi``) or all others (``left_anti``).

    Requests too many to broadcast are copied to each part of a card's rows,
    so that a busy card's do not meet in one task.
    """
    cards = requests.select("card_id").where("card_id IS NOT NULL").distinct()
    if layers.merchant_list_fits(rows.sparkSession, cards):
        return rows.join(F.broadcast(cards), "card_id", how).select(*rows.columns)
    part = F.pmod(F.xxhash64("purchase_id"), F.lit(cleaning.MERCHANT_PARTS)).cast("int")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(cleaning.MERCHANT_PARTS - 1)))
    return rows.withColumn("_part", part).join(cards.withColumn("_part", every_part), ["card_id", "_part"], how).select(*rows.columns)


def _replace_layers(spark: SparkSession, lake_root: str, table_names: dict[str, str] | None) -> None:
    """Put the complete new bronze in place and restate silver and gold from it."""
    paths = stages.lake_paths(lake_root)
    kept, state = _aside(lake_root)
    rows = spark.read.parquet(kept)
    sinks.overwrite_parquet(rows, paths["bronze"])
    stages.transform(spark, paths["bronze"], paths["silver"])
    stages.publish(spark, paths["silver"], f"{lake_root.rstrip('/')}/gold")
    catalog.refresh_tables(spark, list((table_names or stages.DEFAULT_TABLE_NAMES).values()))
    _note(spark, state, False)
    sinks.overwrite_parquet(spark.createDataFrame([], rows.schema), kept)


def erase_cards(spark: SparkSession, lake_root: str, requests: DataFrame, *, table_names: dict[str, str] | None = None) -> None:
    """Erase all purchases of the cards in ``requests`` (column ``card_id``, exact text) from the lake.

    Bronze, silver and the gold tables end as if these purchases had never
    arrived.  Rows without a card stay.  Cards that the lake does not hold
    change nothing, and so does a repeated request.  Raises if a requested
    card is still found afterwards.
    """
    use_utc(spark)
    paths = stages.lake_paths(lake_root)
    kept, state = _aside(lake_root)
    stopped = read_if_present(spark, state, "complete boolean")
    if stopped is not None and not stopped.where("complete").isEmpty():
        _replace_layers(spark, lake_root, table_names)
    bronze = spark.read.parquet(paths["bronze"])
    if not _split(bronze, requests, "left_semi").isEmpty():
        sinks.overwrite_parquet(_split(bronze, requests, "left_anti"), kept)
        _note(spark, state, True)
        _replace_layers(spark, lake_root, table_names)
    left = [name for name in ("bronze", "silver") if not _split(spark.read.parquet(paths[name]), requests, "left_semi").isEmpty()]
    if left:
        raise RuntimeError(f"requested cards remain in {', '.join(left)}")
