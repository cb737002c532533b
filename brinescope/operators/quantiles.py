"""Exact quantiles for groups of any size.

A mergeable sketch gives two limits around each wanted rank, which few of the group's values lie between.  Values between
limits are counted one by one, all others by the gap that they fall into, and running counts over these few rows find the
ranks.  No group is collected, and far outliers change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brinescope.session import new_output_dir
from brinescope.sources.sinks import persist_stage

#: The sketch may err by one rank in this many; limits lie twenty times as far from the wanted rank.
ACCURACY = 10_000
_MARGIN = 20 / ACCURACY
#: Below this number of values the margin is too few ranks, and every value lies between the limits.
_SMALL = 4_000


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Per group: linear-interpolation quantiles of the non-NULL values (numpy 'linear').

    Reads df twice, so it should be a stored table or cheap to compute.
    """
    keys, order = list(keys), sorted(range(len(probs)), key=lambda i: probs[i])
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    sides = [[min(1.0, max(0.0, float(probs[i]) + side)) for i in order] for side in (-_MARGIN, _MARGIN)]
    whole = rows.groupBy(*keys).agg(F.count("*").alias("_size"), F.percentile_approx("_v", sides[0] + sides[1], ACCURACY).alias("_q"),
                                    F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    m = len(probs)
    limits = whole.select(*keys, "_size", *[F.when(F.col("_size") < _SMALL, F.array_repeat(edge, m)).otherwise(F.slice("_q", at, m)).alias(name)
                                            for name, edge, at in (("_lo", F.col("_least"), 1), ("_hi", F.col("_most"), m + 1))])
    # A stored table has a known size, so the planner sends it to the tasks only if it is small.
    limits = persist_stage(df.sparkSession, limits, new_output_dir(df.sparkSession, "quantile_limits"))

    slot = F.size(F.filter("_hi", lambda h: h < F.col("_v")))
    between = F.get("_lo", F.col("_slot")) <= F.col("_v")
    counts = rows.join(limits, keys).withColumn("_slot", slot).groupBy(*keys, "_slot", F.when(between, F.col("_v")).alias("_v")).agg(
        F.count("*").alias("_c"), F.first("_size").alias("_size"))
    # A gap's values lie below all values between the limits that follow it; nulls sort first.
    running = Window.partitionBy(*keys).orderBy("_slot", "_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_end", F.sum("_c").over(running))
    low = [F.floor((F.col("_size") - 1) * F.lit(float(p))) for p in probs]
    ranks = [r for k in low for r in (k, F.least(k + 1, F.col("_size") - 1))]
    found = ranked.groupBy(*keys).agg(F.first("_size").alias("_size"), *[
        F.max(F.when((r < F.col("_end")) & (r >= F.col("_end") - F.col("_c")), F.col("_v"))).alias(f"_r{i}") for i, r in enumerate(ranks)])
    outs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        h = (F.col("_size") - 1) * F.lit(float(p))
        lo_v, hi_v = F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}")
        outs.append((lo_v + (h - F.floor(h)) * (hi_v - lo_v)).alias(name))
    return found.select(*keys, *outs)
