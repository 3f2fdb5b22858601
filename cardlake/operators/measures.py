"""Re-aggregatable sales measures, and where they are computed.

Every gold analysis needs, per group, the purchase count, the exact amount
sum, the count of known amounts and the installment sum.  These add up
across partial groups, so a group's measures can be computed in two steps.
``Totals`` hides which way they are obtained:

* from silver rows (``SilverTotals``): one aggregation;
* from raw purchases and the merchant list (``NamedTotals``): purchases are
  first aggregated per analysis keys and merchant id, merchant names are
  joined to those cells, and the cells are re-aggregated by name.  The join
  then meets one row per cell instead of every purchase, and a merchant
  holding a large share of all purchases is reduced before any shuffle on
  its id.  A merchant id listed k times still contributes its purchases k
  times, exactly as the row-level join does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import money

# Partial measure columns.
N, SUM, BIG, KNOWN, INST = "_n", "_sum", "_big", "_known", "_inst"


def partial_measures() -> list[Column]:
    """Measures over purchase rows: count, exact decimal sum, double sum of the rest, known amounts, installments."""
    x = F.col("purchase_amount")
    return [
        F.count(F.lit(1)).alias(N),
        money.exact_sum_decimal(x).alias(SUM),
        money.rest_sum(x).alias(BIG),
        F.count(x).alias(KNOWN),
        F.sum("installments").alias(INST),
    ]


def merged_measures() -> list[Column]:
    """The same measures over rows that already hold partial measures."""
    return [F.sum(c).alias(c) for c in (N, SUM, BIG, KNOWN, INST)]


def total() -> Column:
    """Sum of known amounts as a double, NULL when there is none."""
    return F.when(F.col(KNOWN) > 0, money.joined(F.col(SUM), F.col(BIG)))


def total_cents() -> Column:
    """The exact sum rounded half away from zero to cents, decimal(20,2); NULL beyond it."""
    return F.when(F.coalesce(F.col(BIG), F.lit(0.0)) == 0, money.round_cents(F.col(SUM))).otherwise(money.round_cents(total()))


def total_cents_double() -> Column:
    """``total_cents`` as a double, for totals of any size."""
    return F.coalesce(total_cents().cast("double"), F.round(total(), 2))


def mean() -> Column:
    """Mean of known amounts."""
    return total() / F.col(KNOWN)


def mean_installments() -> Column:
    """Mean installments over all purchases."""
    return F.col(INST) / F.col(N)


class Totals:
    """Source of per-group measures for a list of grouping keys."""

    def totals(self, keys: Sequence[str]) -> DataFrame:
        raise NotImplementedError


class SilverTotals(Totals):
    """Measures straight from silver (or report) rows."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def totals(self, keys: Sequence[str]) -> DataFrame:
        return self.rows.groupBy(*keys).agg(*partial_measures())


class NamedTotals(Totals):
    """Measures from normalized purchases, naming merchants after aggregating to cells."""

    def __init__(self, purchases: DataFrame, merchants: DataFrame):
        self.purchases = purchases
        self.names = merchants.select("merchant_id", F.col("merchant_name").alias("_listed_name"))

    def totals(self, keys: Sequence[str]) -> DataFrame:
        cell_keys = [k for k in keys if k != "merchant_name"]
        cells = self.purchases.groupBy(*cell_keys, "merchant_id").agg(*partial_measures())
        named = cells.join(self.names, "merchant_id", "left").withColumn(
            "merchant_name", F.coalesce(F.col("_listed_name"), F.col("merchant_id"))
        )
        return named.groupBy(*keys).agg(*merged_measures())
