"""Numeric helpers shared by all scoring code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compensates for floating-point error that leaves a value just below a rounding tie, so that
# the result does not depend on summation order.
ROUNDING_EPSILON = 1e-9

# Doubles at or above this magnitude are already integers, and ``floor`` could overflow a long.
_DOUBLE_INTEGER_THRESHOLD = float(2**52)


def round_score(value: Column, places: int) -> Column:
    """Round to ``places`` decimal places, with ties toward positive infinity."""
    scale = float(10**places)
    shifted = value * scale + 0.5 + ROUNDING_EPSILON
    return (
        F.when(F.abs(shifted) < _DOUBLE_INTEGER_THRESHOLD, F.floor(shifted)).otherwise(
            shifted
        )
        / scale
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the column values to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")
