"""Aggregate expressions with defined tie-breaks.

``argmax(v, x)`` is the value ``v`` on the row with the greatest non-null
``x``, the earliest row winning ties; ``argmin`` likewise for the least. Rows
whose ``x`` is null are never chosen (a bare ``min_by`` would pick them, as a
struct holding a null sorts first). ``newest(v)`` is ``v`` on the latest row
where ``v`` is non-null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(value: Column, measure: Column, time: Column | None = None) -> Column:
    time = F.col("dateTime") if time is None else time
    return F.max_by(value, F.when(measure.isNotNull(), F.struct(measure, -time)))


def argmin(value: Column, measure: Column, time: Column | None = None) -> Column:
    time = F.col("dateTime") if time is None else time
    return F.min_by(value, F.when(measure.isNotNull(), F.struct(measure, time)))


def newest(value: Column, time: Column | None = None, where: Column | None = None) -> Column:
    """``value`` of the latest row (by ``time``) where ``where`` holds (default: value non-null)."""
    time = F.col("dateTime") if time is None else time
    cond = value.isNotNull() if where is None else where
    return F.max_by(value, F.when(cond, time))


def exact_parts(value: Column) -> tuple[Column, Column]:
    """The two sums that make up ``exact_sum``: one in decimals, and one of values too large for them.

    Such sums of parts of the data can be summed again, with the same result as over
    all of it.
    """
    fits = F.abs(value) < 1e9
    return F.sum(F.when(fits, value.cast("decimal(38,18)"))), F.sum(F.when(~fits, value))


def exact_total(exact: Column, rest: Column) -> Column:
    """The sum as a double, from its two parts."""
    exact = exact.cast("double")
    return F.coalesce(exact + rest, exact, rest)


def exact_sum(value: Column) -> Column:
    """Sum of doubles that does not depend on row order.

    Each value is taken exactly to 18 decimal places and added as a decimal,
    so every partitioning and engine gets the same total before it is turned
    back into a double (and then converted and rounded for reports). Values of
    a thousand million or more (corrupt readings) don't fit that decimal; they
    are added as doubles and their sum put on top.
    """
    return exact_total(*exact_parts(value))


def exact_avg(value: Column) -> Column:
    """Mean of the non-null doubles, from an order-independent sum (see ``exact_sum``)."""
    return exact_sum(value) / F.count(value)
