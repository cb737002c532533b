"""Row-offset window features on the hourly grid.

Offsets and frames count rows, not time: on a gapless hourly grid a frame of N
rows is N hours.  Every expression here uses one window spec per key and order,
so a whole feature set is planned as one sort and one Window operator per spec.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinescope.functions.stats import safe_div
from brinescope.session import spread


def spec(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(F.col(order))


def trailing(keys: Sequence[str], order: str, n: int):
    """The row and the n - 1 rows before it."""
    return spec(keys, order).rowsBetween(-(n - 1), 0)


#: Rows of a series whose windows a task works out at a time.
BLOCK_ROWS = 2_048


def in_blocks(df: DataFrame, keys: Sequence[str], order: str, reach: int) -> DataFrame:
    """df dealt over blocks of each series in time order: `_block`, each row's `_place` in its series, and `_own`.

    A block begins with the last `reach` rows before it, so frames that look back no further hold the same rows as on the
    whole series.  These repeated rows are not its own.
    """
    keys, size = list(keys), max(BLOCK_ROWS, reach)
    place = F.row_number().over(spec(keys, order)) - 1
    block, last = F.floor(F.col("_place") / size), F.col("_place") % size >= size - reach
    blocks = F.explode(F.when(last, F.array(block, block + 1)).otherwise(F.array(block))).alias("_block")
    dealt = spread(df.withColumn("_place", place).select("*", blocks), *keys, "_block")
    return dealt.withColumn("_own", F.col("_block") == block)


def over_blocks(df: DataFrame, keys: Sequence[str], order: str, reach: int, columns: Callable[[list[str]], dict[str, Column]]) -> DataFrame:
    """df with the window columns that columns(partition keys) makes, worked out for blocks of each series at once.

    No column may look back on more than `reach` rows.
    """
    made = in_blocks(df, keys, order, reach).withColumns(columns([*keys, "_block"]))
    return made.where("_own").drop("_block", "_place", "_own")


def lag_columns(cols: Sequence[str], lags: Sequence[int], keys, order) -> dict[str, Column]:
    w = spec(keys, order)
    return {f"{c}_lag_{n}h": F.lag(F.col(c), n).over(w) for c in cols for n in lags}


def diff_columns(cols: Sequence[str], periods: Sequence[int], keys, order, name: str = "diff") -> dict[str, Column]:
    w = spec(keys, order)
    return {f"{c}_{name}_{n}h": F.col(c) - F.lag(F.col(c), n).over(w) for c in cols for n in periods}


def rolling_columns(cols: Sequence[str], windows: Sequence[int], keys, order, stat: str) -> dict[str, Column]:
    """Trailing-frame statistic over non-NULL values: mean and min/max need one value, std two."""
    fn = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}[stat]
    return {f"{c}_rolling_{stat}_{n}h": fn(F.col(c)).over(trailing(keys, order, n)) for c in cols for n in windows}


def rolling_sum_columns(col: str, windows: Sequence[int], keys, order, prefix: str) -> dict[str, Column]:
    """Trailing sums; a frame with no value is NULL, not 0."""
    return {f"{prefix}_{n}h": F.sum(F.col(col)).over(trailing(keys, order, n)) for n in windows}


def days_since_event(event: Column, keys, order, name: str = "days_since_significant_rain") -> dict[str, Column]:
    """(row position - position of the latest event at or before it, 0 if none) / 24."""
    w = spec(keys, order)
    rn = F.row_number().over(w)
    last_event = F.max(F.when(F.coalesce(event, F.lit(False)), rn)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return {name: (rn - F.coalesce(last_event, F.lit(0))) / F.lit(24.0)}


def rolling_anomaly_columns(cols: Sequence[str], keys, order, n: int = 24, min_values: int = 6) -> dict[str, Column]:
    """c_anomaly = c - trailing mean and c_zscore = anomaly / trailing sample std, given enough values."""
    w = trailing(keys, order, n)
    out = {}
    for c in cols:
        enough = F.count(F.col(c)).over(w) >= min_values
        anomaly = F.when(enough, F.col(c) - F.avg(F.col(c)).over(w))
        out[f"{c}_anomaly"] = anomaly
        out[f"{c}_zscore"] = F.when(enough, safe_div(anomaly, F.stddev_samp(F.col(c)).over(w)))
    return out


def _neighbours(df: DataFrame, cols: Sequence[str], keys, order) -> DataFrame:
    """Previous and next non-NULL (position, value) of each column, from two running frames.

    Both use running frames (ascending and descending), which Spark evaluates in
    one pass; a frame ending at unboundedFollowing would be re-evaluated per row.
    These rows are several times as wide as the stored ones, so series are dealt over many tasks first.
    """
    df = spread(df, *keys)
    asc = spec(keys, order)
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    run_asc = asc.rowsBetween(Window.unboundedPreceding, 0)
    run_desc = desc.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_pos", F.row_number().over(asc))
    prev = {f"_prev_{c}": F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))),
                                 ignorenulls=True).over(run_asc) for c in cols}
    df = df.withColumns(prev)
    nxt = {f"_next_{c}": F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))),
                                ignorenulls=True).over(run_desc) for c in cols}
    return df.withColumns(nxt)


def interpolate(df: DataFrame, cols: Sequence[str], keys, order) -> DataFrame:
    """Linear interpolation by row position, no gap limit; edges take the nearest value."""
    df = _neighbours(df, cols, keys, order)
    out = {}
    for c in cols:
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        frac = (F.col("_pos") - p["p"]) / (n["p"] - p["p"])
        between = p["v"] + frac * (n["v"] - p["v"])
        out[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(p.isNotNull() & n.isNotNull(), between)
                  .otherwise(F.coalesce(p["v"], n["v"])))
    df = df.withColumns(out)
    return df.drop("_pos", *[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])


def fill_forward(df: DataFrame, cols: Sequence[str], keys, order) -> DataFrame:
    """Last earlier value; the leading gap takes the first value."""
    df = _neighbours(df, cols, keys, order)
    out = {c: F.coalesce(F.col(c), F.col(f"_prev_{c}")["v"], F.col(f"_next_{c}")["v"]) for c in cols}
    df = df.withColumns(out)
    return df.drop("_pos", *[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])


def centered_mean(col: str, keys, order, name: str) -> dict[str, Column]:
    """Mean of the non-NULL values of the previous, current and next rows."""
    return {name: F.avg(F.col(col)).over(spec(keys, order).rowsBetween(-1, 1))}
