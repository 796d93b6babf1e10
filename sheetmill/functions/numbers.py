"""Ratio and growth calculations, returned as unrounded doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(amount: Column, base: Column) -> Column:
    """Return ``amount / base``, or null if ``base`` is not positive."""
    return F.when(base > 0, amount.cast("double") / base.cast("double"))


def growth_pct(amount: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``amount``, or null if ``base`` is not positive."""
    return 100 * safe_ratio(amount - base, base)
