"""Statistical expressions that return null when undefined, rather than NaN or an error."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions.rows import exactly_named


def null_counts(df: DataFrame) -> Column:
    """Return an array with the null count of each column."""
    return F.array(*(F.count_if(exactly_named(name).isNull()) for name in df.columns))


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows where both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def pearson_correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over the rows where both values are non-null.

    Returns null if either column is constant. This is checked with min and max, because rounding
    errors from merging partial aggregates can give a constant column a non-zero variance.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(
        F.covar_pop(x, y), F.sqrt(F.covar_pop(x, x) * F.covar_pop(y, y))
    )
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return F.when(both_vary & ~F.isnan(coefficient), clamped)


def interpolate_at(value_at: Callable[[Column], Column], position: Column) -> Column:
    """Linearly interpolate sorted values at a fractional, zero-based position."""
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * (position - F.floor(position))


def sorted_array_quantile(values: Column, quantile: float) -> Column:
    """Return an exact quantile of a sorted array, or null if the array is empty."""
    return interpolate_at(
        lambda index: F.get(values, index.cast("int")), (F.size(values) - 1) * quantile
    )
