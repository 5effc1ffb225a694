"""Column expressions for parsing, cleaning and comparing numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values within this tolerance of a threshold are treated as equal to it, so results do not depend
# on floating-point summation order.
TOLERANCE = 1e-9

COMPARISONS = ("<", "<=", ">", ">=")

# Spark's cast also accepts "1d", "0x1p3" and "NaN", none of which is a valid measurement.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark otherwise orders NaN above every number."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and padding; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def whole_number(value: Column) -> Column:
    """Cast a double to an integer, returning null if it has a fractional part or overflows."""
    return F.when(value == F.rint(value), value.try_cast("int"))


def compare_with_tolerance(
    value: Column, comparison: str, threshold: Column | float
) -> Column:
    """Compare a value to a threshold within ``TOLERANCE``. Null values yield null."""
    if comparison == "<":
        return value < threshold - TOLERANCE
    if comparison == "<=":
        return value <= threshold + TOLERANCE
    if comparison == ">":
        return value > threshold + TOLERANCE
    if comparison == ">=":
        return value >= threshold - TOLERANCE
    raise ValueError(
        f"Unknown comparison {comparison!r}; expected one of {COMPARISONS}"
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
