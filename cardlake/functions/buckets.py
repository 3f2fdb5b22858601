"""Time buckets derived from a UTC purchase instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(ts: Column | str) -> Column:
    """UTC calendar month as ``yyyy-MM``; NULL for a NULL instant."""
    return F.date_format(_col(ts), "yyyy-MM")


def hour_bucket(ts: Column | str) -> Column:
    """UTC hour of day as two digits followed by ``00`` (``0000``..``2300``)."""
    return F.date_format(_col(ts), "HH00")


def hour_number(hour: Column | str) -> Column:
    """``hour_bucket`` text back to an int 0..23 (``1000`` gives 10)."""
    return F.regexp_replace(_col(hour), "00$", "").try_cast("int")


def installment_flag(installments: Column | str) -> Column:
    """1 when a purchase is split into more than one installment, else 0."""
    return F.when(_col(installments) > 1, F.lit(1)).otherwise(F.lit(0))


def month_index(ym: Column | str) -> Column:
    """``yyyy-MM`` to a running month number (year * 12 + month - 1) for month arithmetic."""
    c = _col(ym)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1


def month_from_index(idx: Column | str) -> Column:
    """Inverse of ``month_index``."""
    c = _col(idx)
    return F.format_string("%04d-%02d", F.floor(c / 12).cast("int"), (F.pmod(c, F.lit(12)) + 1).cast("int"))
