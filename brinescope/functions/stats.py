"""Statistical expressions that stay defined where the textbook formula divides by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL (never an error or infinity)."""
    return F.try_divide(a, F.when(b != 0, b))


def deviation(x: Column, population: bool = False) -> Column:
    """Standard deviation (an aggregate) that is exactly 0 for a constant column.

    Moments merged from several partitions can leave a constant column a tiny
    remainder instead of 0, so constancy is judged by minimum and maximum.
    """
    std = F.stddev_pop(x) if population else F.stddev_samp(x)
    return F.when(F.min(x) < F.max(x), std).otherwise(std * 0)


def pearson_r(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are non-NULL (an aggregate).

    NULL for fewer than two pairs or a constant side, instead of the
    divide-by-zero error that corr() raises under ANSI mode.
    """
    sxy = F.regr_sxy(y, x)
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    r = safe_div(sxy, denom)
    # rounding can push |r| a hair past 1 for perfectly collinear pairs
    r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
    paired_x, paired_y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    varies = (F.min(paired_x) < F.max(paired_x)) & (F.min(paired_y) < F.max(paired_y))
    return F.when(varies, r)


def pair_count(y: Column, x: Column) -> Column:
    """Number of rows where both are non-NULL (an aggregate)."""
    return F.regr_count(y, x)
