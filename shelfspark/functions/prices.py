"""Parsing of scraped price text into pounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from price text before it is read as a number: the pound
# sign, the comma and the six ASCII white-space characters (space, tab, line
# feed, vertical tab, form feed, carriage return).  A no-break space stays.
PRICE_NOISE = "£,\t\n\x0b\f\r "

# A plain decimal number with optional sign and exponent.
NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Digits after the third decimal place cannot change a half-up rounding to pence, so they are cut
# from plain numbers; what is left fits this decimal exactly.
SURPLUS_DIGITS = "^([+-]?[0-9]*[.][0-9]{3})[0-9]+$"
_EXACT = "decimal(38,3)"
# For numbers with an exponent, whose digits can't be cut as text.
_SCALED = "decimal(38,18)"

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def finite_or_null(c: Column) -> Column:
    """The value itself when finite, else NULL (NaN and infinities count as missing)."""
    return F.when(is_finite(c), c)


def price_text_cleaned(price_raw: Column) -> Column:
    """Delete the noise characters; ``translate`` does it without a regular expression."""
    return F.translate(price_raw, PRICE_NOISE, "")


def parse_price(price_raw: Column) -> Column:
    """Price text to a DOUBLE in pounds, rounded half up to pence on its decimal form.

    Text that is not a finite number after removing the noise characters gives NULL.
    The decimal path makes ``19.995`` round to 20.00 and ``0.005`` to 0.01 exactly;
    numbers too large for the decimal fall back to double rounding.
    """
    cleaned = price_text_cleaned(price_raw)
    plain = F.when(~F.lower(cleaned).contains("e"), F.regexp_replace(cleaned, SURPLUS_DIGITS, "$1"))
    exact = F.round(F.coalesce(plain.try_cast(_EXACT), cleaned.try_cast(_SCALED)), 2).cast("double")
    wide = F.round(cleaned.try_cast("double"), 2)
    return F.when(cleaned.rlike(NUMBER_PATTERN), F.coalesce(exact, finite_or_null(wide)))
