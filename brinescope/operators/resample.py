"""Hourly resampling onto a gapless grid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AGGS = {
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
}


def hour_of(t: Column) -> Column:
    return F.date_trunc("hour", t)


def hour_grid(bounds: DataFrame, keys: Sequence[str], lo: str, hi: str, out: str = "hour") -> DataFrame:
    """Every hour from lo to hi (both hour starts) per key row.

    Days are listed first and then the hours of each day, so that no array
    grows with more than the number of days.
    """
    day = F.explode(F.sequence(F.date_trunc("day", lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias("_day")
    days = bounds.where(F.col(lo) <= F.col(hi)).select(*keys, lo, hi, day)
    hour = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")
    hours = days.select(*keys, lo, hi, "_day", hour).withColumn(
        out, F.timestamp_seconds(F.unix_seconds("_day") + 3600 * F.col("_h")))
    return hours.where(F.col(out).between(F.col(lo), F.col(hi))).select(*keys, out)


def resample_hourly(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], time_col: str = "time",
                    rules: Mapping[str, str | None] | None = None, out: str = "hour",
                    fill_grid: bool = True) -> DataFrame:
    """Aggregate each value column per key and hour, over non-NULL values.

    rules maps a column to "mean" (default), "max", "min" or "sum"; None drops
    it.  A "sum" over no values is 0.  With fill_grid, every hour between a
    key's first and last sample appears, empty hours holding NULL.

    The aggregate is partial (map-side) and shuffled on (keys, hour); the grid
    comes from a tiny per-key min/max over the aggregate and is joined back on
    the same keys.
    """
    rules = dict(rules or {})
    cols = [c for c in value_cols if rules.get(c, "mean") is not None]
    aggs = [_AGGS[rules.get(c, "mean")](F.col(c)).cast("double").alias(c) for c in cols]
    hourly = df.withColumn(out, hour_of(F.col(time_col))).groupBy(*keys, out).agg(*aggs)
    if fill_grid:
        bounds = hourly.groupBy(*keys).agg(F.min(out).alias("_lo"), F.max(out).alias("_hi"))
        grid = hour_grid(bounds, keys, "_lo", "_hi", out)
        hourly = grid.join(hourly, [*keys, out], "left")
    sums = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols if rules.get(c) == "sum"}
    if sums:
        hourly = hourly.withColumns(sums)
    return hourly.select(*keys, out, *cols)
