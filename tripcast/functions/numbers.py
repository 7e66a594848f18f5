"""Number parsing and arithmetic helpers, all JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction (".5" and "5." are accepted too).
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Exact type used for rates whenever means are compared: eight fractional digits.
RATE_DECIMAL = "decimal(24,8)"


WHITESPACE = " \t\n\r\f\u000b"


def strip_outer(col: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.trim(col, F.lit(WHITESPACE))


def number_text(col: Column) -> Column:
    """Rate text without thousands commas and outer white space."""
    return strip_outer(F.replace(col, F.lit(","), F.lit("")))


def parse_number(col: Column, to: str = "double") -> Column:
    """Parse text such as ``' 1,245.04 '``; anything but a plain decimal number is NULL.

    ``try_cast`` alone would accept ``NaN`` and ``12d``, so the text is checked
    against a plain-number pattern first.  Never fails on bad text.
    """
    text = number_text(col)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(to))


def parse_rate_decimal(col: Column) -> Column:
    return parse_number(col, RATE_DECIMAL)


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def hinge_above(col: Column, threshold: float) -> Column:
    """max(x - t, 0); a NULL x adds nothing."""
    return F.coalesce(F.greatest(col - F.lit(float(threshold)), F.lit(0.0)), F.lit(0.0))


def hinge_below(col: Column, threshold: float) -> Column:
    """max(t - x, 0); a NULL x adds nothing."""
    return F.coalesce(F.greatest(F.lit(float(threshold)) - col, F.lit(0.0)), F.lit(0.0))


def mean_of_available(*cols: Column) -> Column:
    """Mean of the non-NULL inputs, NULL when all are NULL."""
    total = None
    count = None
    for c in cols:
        v = F.coalesce(c.cast("double"), F.lit(0.0))
        n = F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = v if total is None else total + v
        count = n if count is None else count + n
    return F.when(count > 0, total / count)


def truncate_int(col: Column) -> Column:
    """Truncate toward zero; NULL stays NULL."""
    return F.when(col.isNotNull(), F.when(col < 0, F.ceil(col)).otherwise(F.floor(col))).cast("int")


# Fixed-point type for averaging measured values (up to six decimals).
MEASURE_DECIMAL = "decimal(18,6)"


def exact_mean(col: Column) -> Column:
    """Mean of the non-NULL values, summed in fixed point so the result does not
    depend on the order rows are added in (double sums do, in the last bits, and
    a truncated score could flip).  Values keep up to six decimals."""
    return F.avg(col.cast(MEASURE_DECIMAL)).cast("double")
