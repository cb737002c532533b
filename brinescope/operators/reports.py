"""Per-station reports over hourly and labelled tables.

All reports are single aggregates grouped by station (and a small second key),
so they run as partial aggregates with one small shuffle each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinescope.functions.stats import safe_div
from brinescope.operators.quantiles import exact_quantiles
from brinescope.profiles import DANGER, LABEL_NAMES

LABEL = "safety_label"
QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "median", "q75")


def long_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "parameter",
                value: str = "value") -> DataFrame:
    """Unpivot value columns into (keys, name, value) rows."""
    return df.select(*keys, *[F.col(c).cast("double") for c in cols]).unpivot(list(keys), list(cols), name, value)


def pct(part, whole):
    return F.try_divide(F.lit(100.0) * part, whole)


def label_distribution(labelled: DataFrame, keys=("station_id",)) -> DataFrame:
    """Hours and share of each class per station; all three classes listed, zeros included."""
    keys = list(keys)
    counts = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(LABEL) == k).alias(f"_c{k}") for k in LABEL_NAMES],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).cast("int").alias(LABEL), F.lit(name).alias("label_name"),
                 F.col(f"_c{k}").cast("bigint").alias("hours"))
        for k, name in LABEL_NAMES.items()
    ])).alias("_r")
    return counts.select(*keys, "_total", rows).select(
        *keys, "_r.*", F.coalesce(pct(F.col("_r.hours"), F.col("_total")), F.lit(0.0)).alias("pct"))


def label_summary_wide(labelled: DataFrame, keys=("station_id",)) -> DataFrame:
    """One row per station: total hours, and count and percentage per class."""
    keys = list(keys)
    total = F.count(F.lit(1))
    names = {0: "safe", 1: "caution", 2: "danger"}
    aggs = [total.alias("total_hours")]
    aggs += [F.count_if(F.col(LABEL) == k).alias(f"{n}_hours") for k, n in names.items()]
    out = labelled.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "total_hours", *[f"{n}_hours" for n in names.values()],
                      *[pct(F.col(f"{n}_hours"), F.col("total_hours")).alias(f"{n}_pct") for n in names.values()])


def unsafe_share(labelled: DataFrame, keys: Sequence[str], by_name: str, by_expr) -> DataFrame:
    """Hours and percentage with label > 0 per station and grouping value."""
    return (labelled.groupBy(*keys, by_expr.alias(by_name))
            .agg(F.count(F.lit(1)).alias("hours"), F.count_if(F.col(LABEL) > 0).alias("_u"))
            .select(*keys, by_name, "hours", pct(F.col("_u"), F.col("hours")).alias("unsafe_pct")))


def class_comparison(labelled: DataFrame, keys: Sequence[str], params: Sequence[str]) -> DataFrame:
    """Mean of each parameter per class, and the DANGER to SAFE ratio."""
    keys = list(keys)
    lab = F.col(LABEL)
    aggs = []
    for p in params:
        for k, n in ((0, "safe"), (1, "caution"), (2, "danger")):
            aggs.append(F.avg(F.when(lab == k, F.col(p))).alias(f"{p}__{n}"))
    wide = labelled.groupBy(*keys).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("parameter"), F.col(f"{p}__safe").alias("safe_mean"),
                 F.col(f"{p}__caution").alias("caution_mean"), F.col(f"{p}__danger").alias("danger_mean"))
        for p in params
    ])).alias("_r")
    out = wide.select(*keys, rows).select(*keys, "_r.*")
    return out.withColumn("danger_vs_safe", safe_div(F.col("danger_mean"), F.col("safe_mean")))


def missing_report(hourly: DataFrame, keys: Sequence[str], params: Sequence[str]) -> DataFrame:
    """Missing hourly values per station and parameter, with the station's hour count."""
    keys = list(keys)
    wide = hourly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hours"), *[F.count_if(F.col(p).isNull()).alias(p) for p in params])
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("parameter"), F.col(p).alias("missing")) for p in params]))
    return (wide.select(*keys, "hours", rows.alias("_r"))
            .select(*keys, "_r.parameter", "_r.missing", "hours", pct(F.col("_r.missing"), F.col("hours")).alias("missing_pct")))


def summary_stats(df: DataFrame, keys: Sequence[str], params: Sequence[str], exact: bool = True,
                  approx_accuracy: int = 10_000) -> DataFrame:
    """Per station and parameter with a value: n, mean, sample std, min, quartiles, max, missing shares.

    Moments come from one wide partial aggregate.  Quartiles are exact
    (see quantiles.py; df is read three times) or, with exact=False, a sketch whose rank
    error is at most n / approx_accuracy.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for p in params:
        c = F.col(p)
        aggs += [F.count(c).alias(f"{p}__n"), F.avg(c).alias(f"{p}__mean"), F.stddev_samp(c).alias(f"{p}__std"),
                 F.min(c).alias(f"{p}__min"), F.max(c).alias(f"{p}__max")]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("parameter"), F.col(f"{p}__n").alias("n"), F.col(f"{p}__mean").alias("mean"),
                 F.col(f"{p}__std").alias("std"), F.col(f"{p}__min").alias("min"), F.col(f"{p}__max").alias("max"))
        for p in params
    ])).alias("_r")
    moments = wide.select(*keys, "_rows", rows).select(*keys, "_rows", "_r.*").where(F.col("n") > 0)
    long = long_values(df, keys, params)
    if exact:
        quart = exact_quantiles(long, [*keys, "parameter"], "value", QUARTILES, QUARTILE_NAMES)
    else:
        q = F.percentile_approx(F.col("value"), list(QUARTILES), approx_accuracy)
        quart = (long.where(F.col("value").isNotNull()).groupBy(*keys, "parameter").agg(q.alias("_q"))
                 .select(*keys, "parameter", *[F.col("_q")[i].alias(n) for i, n in enumerate(QUARTILE_NAMES)]))
    out = moments.join(quart, [*keys, "parameter"], "left")
    missing = pct(F.col("_rows") - F.col("n"), F.col("_rows"))
    return out.select(
        *keys, "parameter", F.col("n").cast("bigint").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", *QUARTILE_NAMES, "max",
        missing.alias("missing_pct"), (F.lit(100.0) - missing).alias("valid_pct"),
    )


def preview(df: DataFrame, keys: Sequence[str], order: str, n: int = 10) -> DataFrame:
    """The first n rows per station by time (a top-k per group, not a global sort)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def class_histogram(long: DataFrame, keys: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histogram per (keys) group over its own min..max; empty bins included.

    long holds (keys..., value).  A constant group spans value +- 0.5.  Bins are
    counted with one aggregate; the bin list comes from the small bounds table.
    """
    keys = list(keys)
    v = F.col("value")
    base = long.where(v.isNotNull())
    bounds = base.groupBy(*keys).agg(F.min(v).alias("_mn"), F.max(v).alias("_mx"), F.count(v).alias("_total"))
    bounds = bounds.select(
        *keys, "_total", (F.col("_mn") == F.col("_mx")).alias("_const"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # bin k holds lo + k*w <= v < lo + (k+1)*w; the division may land one off at an edge
    lo_, w_ = F.col("_lo"), F.col("_w")
    k0 = F.floor((v - lo_) / w_).cast("int")
    idx = F.when(lo_ + k0 * w_ > v, k0 - 1).when(lo_ + (k0 + 1) * w_ <= v, k0 + 1).otherwise(k0)
    idx = F.when(idx >= bins, bins - 1).when(idx < 0, 0).otherwise(idx)
    # a constant group's value is the middle of its range: in exact arithmetic the start of bin bins // 2
    idx = F.when(F.col("_const"), F.lit(bins // 2)).otherwise(idx)
    counts = base.join(bounds, keys, "inner").groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*keys, "_total", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    lo = F.col("_lo") + F.col("bin") * F.col("_w")
    return out.select(
        *keys, F.col("bin").cast("int"), lo.alias("bin_lo"), (lo + F.col("_w")).alias("bin_hi"), "count",
        (F.col("count") / (F.col("_total") * F.col("_w"))).alias("density"),
    )


def first_of_each_class(df: DataFrame, keys: Sequence[str], order: str, carried: Sequence[str]) -> DataFrame:
    """Per station and class, the carried columns of the earliest row (min_by, no sort)."""
    keys = list(keys)
    out = df.groupBy(*keys, LABEL).agg(F.min_by(F.struct(order, *carried), F.col(order)).alias("_r"))
    return out.select(*keys, LABEL, F.col(f"_r.{order}").alias(order), *[F.col(f"_r.{c}").alias(c) for c in carried])


def danger_timing(labelled: DataFrame, keys: Sequence[str], order: str = "hour") -> DataFrame:
    keys = list(keys)
    danger = labelled.where(F.col(LABEL) == DANGER)
    per_month = danger.groupBy(*keys, F.month(order).alias("month")).agg(F.count(F.lit(1)).alias("danger_hours"))
    span = danger.groupBy(*keys).agg(F.min(order).alias("first_danger"), F.max(order).alias("last_danger"))
    return per_month.join(span, keys).select(*keys, F.col("month").cast("int"), "danger_hours", "first_danger", "last_danger")


def condition_shares(labelled: DataFrame, keys: Sequence[str], conditions: dict, tier: int = DANGER) -> DataFrame:
    """Among rows of one tier: how many meet each named condition (all listed, zeros included)."""
    keys = list(keys)
    rows = labelled.where(F.col(LABEL) == tier)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{name}") for name, cond in conditions.items()]
    wide = rows.groupBy(*keys).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("condition"), F.col(f"_{name}").cast("bigint").alias("hours"))
        for name in conditions
    ])).alias("_r")
    return wide.select(*keys, "_total", stack).select(
        *keys, "_r.condition", "_r.hours", pct(F.col("_r.hours"), F.col("_total")).alias("pct"))
