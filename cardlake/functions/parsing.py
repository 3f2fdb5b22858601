"""Reading the raw feed's text columns.

The acquirer sends dates, amounts and installments as text.  Each reader
returns NULL for text it cannot read instead of failing the job, and a
matching ``*_readable`` predicate tells unreadable text apart from a NULL
input, which data-quality jobs and the quarantine need.

All rules are expressed with built-in functions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of raw text: ASCII white space.
WHITESPACE = " \t\n\r\f\u000b"

# Accepted timestamp shapes: "yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss" with an
# optional offset (Z, +hh:mm, -hh:mm), or a bare "yyyy-MM-dd" meaning midnight.
PLAIN_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$"
BARE_DATE = r"^\d{4}-\d{2}-\d{2}$"

# A decimal number with "." as point, an optional sign and an optional exponent.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

UNKNOWN_CATEGORY = "Unknown category"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """The text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_timestamp(c: Column | str) -> Column:
    """Text to a UTC instant, NULL when the text is not one of the accepted shapes.

    Impossible dates such as 2018-02-30 give NULL.  Offsets are converted to
    UTC; text without an offset is read as UTC (the session time zone).
    """
    t = clean_text(c)
    return (
        F.when(t.rlike(PLAIN_TIMESTAMP), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(t.rlike(ISO_TIMESTAMP), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[XXX]")))
        .when(t.rlike(BARE_DATE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    )


def parse_number(c: Column | str) -> Column:
    """Text to a finite double, NULL for text that is not a plain decimal number."""
    t = clean_text(c)
    d = F.when(t.rlike(NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_whole_number(c: Column | str) -> Column:
    """Text read as a number and truncated toward zero; NULL when unreadable."""
    return parse_number(c).try_cast("int")


def parse_installments(c: Column | str) -> Column:
    """Installments as an int; NULL or unreadable text counts as 0."""
    return F.coalesce(parse_whole_number(c), F.lit(0))


def default_category(c: Column | str, unknown: str = UNKNOWN_CATEGORY) -> Column:
    """A missing category becomes ``unknown`` (``Unknown category``); any other text stays as sent."""
    return F.coalesce(_col(c), F.lit(unknown))


def timestamp_unreadable(c: Column | str) -> Column:
    """True when the text is present but is not a readable timestamp."""
    return _col(c).isNotNull() & parse_timestamp(c).isNull()


def number_unreadable(c: Column | str) -> Column:
    """True when the text is present but is not a readable finite number."""
    return _col(c).isNotNull() & parse_number(c).isNull()


def whole_number_unreadable(c: Column | str) -> Column:
    """True when the text is present but cannot be read as installments."""
    return _col(c).isNotNull() & parse_whole_number(c).isNull()
