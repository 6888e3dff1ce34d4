"""Rounding as reports show it.

Reports round half to even after scaling, ``rint(x * 10^n) / 10^n``. This is
the scaled form NumPy uses, and it differs from Spark's ``round`` (half up) and
``bround`` (decimal half even) on values such as 0.545 whose binary value sits
just above or below the half.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column, digits: int = 0) -> Column:
    """Round half to even at ``digits`` places after scaling; null stays null."""
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def truncate(c: Column) -> Column:
    """Drop the fraction toward zero, giving a bigint."""
    return c.cast("bigint")
