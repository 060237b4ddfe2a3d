"""Typing raw feed text into silver values.

Each function returns a Column expression that turns unreadable text into NULL
instead of failing the job, so a bad value never stops a load and never drops
its row. All of them are built-in expressions and stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.util import col

# Layout of invoice times in the order feed (UTC, minute precision).
INVOICE_TS_FORMAT = "dd/MM/yyyy HH:mm"
# Layout of price days in the price feed.
PRICE_DATE_FORMAT = "yyyy-MM-dd"
UNIT_PRICE_TYPE = DecimalType(10, 5)


def parse_int(c: Column | str) -> Column:
    """Text as a 32-bit integer, surrounding blanks ignored, else NULL.

    Fractions (``2.7``), words and values past 32 bits give NULL.
    """
    return F.trim(col(c)).try_cast("int")


def parse_quantity(c: Column | str) -> Column:
    return parse_int(c)


def parse_invoice_ts(c: Column | str, fmt: str = INVOICE_TS_FORMAT) -> Column:
    """Invoice time text as a timestamp; impossible dates and other layouts give NULL."""
    return F.try_to_timestamp(col(c), F.lit(fmt))


def parse_price_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; impossible days give NULL."""
    return F.try_to_timestamp(col(c), F.lit(PRICE_DATE_FORMAT)).cast("date")


def parse_unit_price(c: Column | str) -> Column:
    """Price text as DECIMAL(10,5), rounded half up; NULL when unreadable or too large."""
    return F.trim(col(c)).try_cast(UNIT_PRICE_TYPE)


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price as an exact DECIMAL(21,5); NULL if either is NULL."""
    return (col(quantity).cast(DecimalType(10, 0)) * col(unit_price)).cast(DecimalType(21, 5))
