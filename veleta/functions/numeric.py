"""Missing-value handling, rounding and aggregates that are deterministic across clusters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nanvl, rint, try_divide


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Both mean "missing", but Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding and rescaling in double precision, as NumPy does."""
    scale = 10.0**decimals
    # Adding zero normalises -0.0 to 0.0.
    return rint(value * scale) / scale + 0.0


def round_float_error(value: Column) -> Column:
    """Round to six decimals so that floating-point error cannot affect threshold comparisons."""
    return round_half_even(value, 6)


def exact_sum(value: Column) -> Column:
    """Sum values rounded to six decimals, giving the same result in any aggregation order.

    Means of one-decimal readings often fall on a rounding tie, where the last bit of a
    floating-point sum would decide the result. Summing integer millionths is exact up to a total
    of nine billion.
    """
    return F.sum(rint(value * 1e6)) / 1e6


def exact_mean(value: Column) -> Column:
    """Return `exact_sum` divided by the non-null count, or null if there are no values."""
    return try_divide(exact_sum(value), count(value))


def truncated(value: Column | str) -> Column:
    """Truncate toward zero, returning null if the value is missing or overflows a long."""
    return nan_as_null(value).try_cast("long")
