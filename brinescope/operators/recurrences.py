"""First-order recurrences (exponential smoothing, decaying peak envelope) without a row loop.

Both recurrences are linear or max-plus maps, so they split into time blocks:
inside a block every value is a closed-form running aggregate relative to the
block start (exponents stay small, so nothing overflows), and each block hands
one carried value to the next.  The carry is a short prefix scan over the block
table (one row per station and block).  Blocks are window partitions of their
own, so a long series is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_HOURS = 168


def _blocked(df: DataFrame, order: str, block_hours: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.unix_seconds(F.col(order)) / (3600 * block_hours)))


def exp_smooth(df: DataFrame, keys: Sequence[str], order: str, col: str, alpha: float = 0.05,
               name: str = "smoothed", block_hours: int = BLOCK_HOURS) -> DataFrame:
    """y = x at the first non-NULL x, then y = (1 - alpha) * y_prev + alpha * x; NULL x keeps y.

    Rows before the first value get NULL.  With d = 1 - alpha and j the rank of
    a valued row within its block, y_j = d^j * (Y_prev + alpha * sum_{s<=j} b_s d^-j_s)
    where b_s = x_s, except b = x / alpha on the series' first value.
    """
    keys = list(keys)
    d = 1.0 - alpha
    x = F.col(col)
    df = _blocked(df, order, block_hours)
    bw = Window.partitionBy(*keys, "_blk").orderBy(order)
    run = bw.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_j", F.count(x).over(run))  # valued rows so far in the block
    blocks = (df.groupBy(*keys, "_blk")
              .agg(F.count(x).alias("_m"),
                   F.min(F.when(x.isNotNull(), F.col(order))).alias("_first_t")))
    # carried state before each block: (has value, Y) via a prefix scan over earlier blocks
    pw = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prior", F.sum("_m").over(pw))
    df = df.join(blocks.select(*keys, "_blk", "_prior", "_first_t"), [*keys, "_blk"], "left")
    first = (F.coalesce(F.col("_prior"), F.lit(0)) == 0) & (F.col(order) == F.col("_first_t"))
    b = F.when(first, x / alpha).otherwise(x)
    term = F.when(x.isNotNull(), b * F.pow(F.lit(d), -F.col("_j").cast("double")))
    df = df.withColumn("_acc", F.sum(term).over(run))
    # block totals for the carry: S_b = d^m * sum b_s d^-j_s, Y_b = d^m Y_{b-1} + alpha S_b
    totals = (df.groupBy(*keys, "_blk")
              .agg(F.first("_prior").alias("_prior"), F.max("_j").alias("_m"), F.max_by("_acc", "_j").alias("_t")))
    totals = totals.withColumn("_s", F.pow(F.lit(d), F.col("_m").cast("double")) * F.coalesce("_t", F.lit(0.0)))
    seq = F.collect_list(F.struct(F.col("_m").cast("double").alias("m"), F.col("_s").alias("s"))).over(pw)
    carry = F.aggregate(seq, F.lit(0.0), lambda acc, e: F.pow(F.lit(d), e["m"]) * acc + F.lit(alpha) * e["s"])
    totals = totals.select(*keys, "_blk", carry.alias("_carry"))
    df = df.join(totals, [*keys, "_blk"], "left")
    has_prior = F.coalesce(F.col("_prior"), F.lit(0)) > 0
    carried = F.when(has_prior, F.col("_carry")).otherwise(F.lit(0.0))
    y_valued = F.pow(F.lit(d), F.col("_j").cast("double")) * (carried + F.lit(alpha) * F.col("_acc"))
    y = F.when(x.isNotNull(), y_valued)
    df = df.withColumn("_y", y)
    # NULL x keeps the latest y: last valued y in the block, else the carried value
    last_in_block = F.last("_y", ignorenulls=True).over(run)
    filled = F.coalesce(F.col("_y"), last_in_block, F.when(has_prior, F.col("_carry")))
    out = df.withColumn(name, filled)
    return out.drop("_blk", "_j", "_prior", "_first_t", "_acc", "_carry", "_y")


def peak_envelope(df: DataFrame, keys: Sequence[str], order: str, col: str, event, decay: float = 0.85,
                  name: str = "envelope", block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Over rows with a value: y = x on the first row and on event rows, else max(x, decay * y_prev).

    Equivalent closed form: y_i = max over rows j since the latest reset of
    x_j * decay^(i - j).  Within a block this is decay^r * running max of
    x_j * decay^-r_j (r = rank in the block), split at events; the value at
    the end of a block is carried into the next.  Rows without a value are dropped.
    """
    keys = list(keys)
    x = F.col(col)
    c = decay
    kept = _blocked(df.where(x.isNotNull()), order, block_hours)
    kept = kept.withColumn("_ev", F.coalesce(event, F.lit(False)))
    bw = Window.partitionBy(*keys, "_blk").orderBy(order)
    run = bw.rowsBetween(Window.unboundedPreceding, 0)
    kept = kept.withColumns({"_r": F.row_number().over(bw), "_seg": F.sum(F.col("_ev").cast("int")).over(run)})
    sw = Window.partitionBy(*keys, "_blk", "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    scaled = x * F.pow(F.lit(c), -F.col("_r").cast("double"))
    kept = kept.withColumn("_loc", F.pow(F.lit(c), F.col("_r").cast("double")) * F.max(scaled).over(sw))
    blocks = (kept.groupBy(*keys, "_blk")
              .agg(F.max("_r").alias("_m"), F.max(F.col("_ev").cast("int")).alias("_has_ev"),
                   F.max_by("_loc", "_r").alias("_end")))
    pw = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    seq = F.collect_list(F.struct(F.col("_m").cast("double").alias("m"), F.col("_has_ev").alias("ev"),
                                  F.col("_end").alias("e"))).over(pw)
    carry = F.aggregate(
        seq, F.lit(None).cast("double"),
        lambda acc, e: F.when(e["ev"] == 1, e["e"]).otherwise(F.greatest(e["e"], acc * F.pow(F.lit(c), e["m"]))))
    blocks = blocks.select(*keys, "_blk", carry.alias("_carry"))
    kept = kept.join(blocks, [*keys, "_blk"], "left")
    from_prev = F.when(F.col("_seg") == 0, F.col("_carry") * F.pow(F.lit(c), F.col("_r").cast("double")))
    y = F.greatest(F.col("_loc"), from_prev)
    return kept.withColumn(name, y).drop("_blk", "_ev", "_r", "_seg", "_loc", "_carry")
