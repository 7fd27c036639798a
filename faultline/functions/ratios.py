"""Ratio comparisons on counts without precision loss or overflow."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to ``decimal(38,0)`` so that multiplying counts does not overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def is_ratio_at_least(
    count: Column | str, total: Column | str, threshold: float | Decimal
) -> Column:
    """Check whether ``count >= threshold * total``, treating ``threshold`` as an exact decimal literal."""
    ratio = Fraction(str(threshold))
    return (
        to_wide_decimal(count) * ratio.denominator
        >= to_wide_decimal(total) * ratio.numerator
    )


def is_ratio_at_most(
    count: Column | str, total: Column | str, threshold: float | Decimal
) -> Column:
    """Check whether ``count <= threshold * total``, treating ``threshold`` as an exact decimal literal."""
    ratio = Fraction(str(threshold))
    return (
        to_wide_decimal(count) * ratio.denominator
        <= to_wide_decimal(total) * ratio.numerator
    )
