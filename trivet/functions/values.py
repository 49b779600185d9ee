"""Money, date-time text and list formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"
# A date-time written as yyyy-MM-dd HH:mm:ss with ASCII digits only.
DATE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def to_cents(amount: Column) -> Column:
    """A double as an exact decimal rounded half-up to cents (from its shortest decimal form)."""
    return F.round(amount.cast("decimal(38,10)"), 2).cast(CENTS)


def parse_utc_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null for another layout or an impossible date.

    Built from the matched fields with an explicit UTC zone, so the result
    does not depend on the session time zone.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_TIME_PATTERN, i).try_cast("int")

    return F.when(
        text.rlike(DATE_TIME_PATTERN),
        F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC")),
    )


def day_of(text: Column) -> Column:
    """The ``yyyy-MM-dd`` day of a valid date-time text, else null."""
    return F.when(parse_utc_datetime(text).isNotNull(), F.substring(text, 1, 10))


def join_strings(sep: str, values: Column) -> Column:
    """Join a list with ``sep``; an empty list gives "", a null element prints ``null``."""
    return F.array_join(values, sep, "null")
