"""Order-independent money arithmetic.

A double sum depends on the order rows meet in, which differs with the
partitioning, so the same data could give different totals on different
clusters.  Amounts are summed as decimals instead (exact and associative)
and converted back to double at the end.  What the decimal type cannot hold,
amounts from 1e21 on and digits after the sixth place, is summed as doubles
beside them, so that no value is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for exact sums: 22 integer digits, 6 fractional digits.
SUM_TYPE = "decimal(28,6)"
_DECIMAL_LIMIT = 1e21


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum_decimal(c: Column | str) -> Column:
    """Exact sum as decimal(38,6) of what fits; ``rest_sum`` has the remainder."""
    x = _col(c)
    return F.sum(F.when(F.abs(x) < _DECIMAL_LIMIT, x.cast(SUM_TYPE)))


def rest_sum(c: Column | str) -> Column:
    """Double sum of what ``exact_sum_decimal`` leaves out: 0 for amounts up to 1e21 with at most six places."""
    x = _col(c)
    held = F.when(F.abs(x) < _DECIMAL_LIMIT, x.cast(SUM_TYPE)).cast("double")
    return F.sum(x - F.coalesce(held, F.lit(0.0)))


def both_sums(c: Column | str, name: str) -> list[Column]:
    """Both parts of a sum as columns ``name`` and ``name_rest``, which add up across partial groups."""
    return [exact_sum_decimal(c).alias(name), rest_sum(c).alias(f"{name}_rest")]


def joined(exact: Column, rest: Column) -> Column:
    """The two parts of a sum as one double; a missing part counts 0."""
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: sum of non-NULL values as a double, NULL when there are none."""
    x = _col(c)
    return F.when(F.count(x) > 0, joined(exact_sum_decimal(x), rest_sum(x)))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: mean of non-NULL values from the exact sum; NULL when there are none."""
    x = _col(c)
    return exact_sum(x) / F.count(x)


def round_cents(c: Column | str) -> Column:
    """Round half away from zero to two places, computed in decimal, as decimal(20,2); NULL beyond it."""
    return F.round(_col(c).try_cast("decimal(38,10)"), 2).try_cast("decimal(20,2)")


def round_cents_double(c: Column | str) -> Column:
    """``round_cents`` as a double, for values of any size."""
    return F.coalesce(round_cents(c).cast("double"), F.round(_col(c).cast("double"), 2))
