"""Fitting one model for each station side by side, and applying the fitted models.

A model is fitted in one task on a bounded sample of its training rows, so neither a long series nor a model shared by many
stations outgrows a task.  Fitted models form a table; it meets the rows to predict in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brinescope.session import spread

#: Training rows of one fit; about seven years of hours.  Of a longer series, an even share of all rows is drawn.
MOST_ROWS = 65_536
#: Rows that a task predicts at a time.
BLOCK_ROWS = 16_384


def with_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """df with its features as one array `_x`; a missing value counts as 0."""
    return df.withColumn("_x", F.array(*[F.coalesce(F.col(c).cast("float"), F.lit(0.0).cast("float")) for c in features]))


def with_figures(rows: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rows with the figures of their group, of which there is one short row for each group.

    The planner takes rows with long arrays for small ones; left to itself it would send them all to one task that holds the figures.
    """
    return rows.join(F.broadcast(figures), [*keys])


def samples(train: DataFrame, keys: Sequence[str], count: int, most: int, task_rows: int = 1) -> DataFrame:
    """Samples of each group's rows, numbered by `sample` from 0 to `of` - 1: `count` of about `most` rows if a group has more.

    A group of at most `most` rows is its own sample, repeated once for each `task_rows` rows but at most `count` times, so
    that many short series need not be copied over and over.  Rows are drawn by a hash of their content, so a repeated task
    draws the same ones.
    """
    n = F.count("*")
    copies = F.when(n > most, count).otherwise(F.least(F.lit(count), F.ceil(n / task_rows))).cast("int")
    size = train.groupBy(*keys).agg((F.lit(float(most)) / n).alias("_share"), copies.alias("of"))
    draw = F.pmod(F.xxhash64(*train.columns, "sample"), F.lit(1 << 40)) / float(1 << 40)
    dealt = with_figures(train, size, keys).withColumn("sample", F.explode(F.sequence(F.lit(0), F.col("of") - 1)))
    return spread(dealt.where((F.col("_share") >= 1) | (draw < F.col("_share"))).drop("_share"), *keys, "sample")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks] or [np.zeros(0)])
    return flat.reshape(-1, width)


def predict(rows: DataFrame, models: DataFrame, keys: Sequence[str], kept: Sequence[str], score: Callable[[np.ndarray, pa.Table], np.ndarray],
            width: int) -> DataFrame:
    """(keys, kept, prediction) of all rows (keys, kept, _x) whose group has a model.

    score(x, models of the group) returns a class for each row.  A group's rows are dealt over blocks, and each block gets the
    group's models.
    """
    schema = T.StructType([*[rows.schema[c] for c in [*keys, *kept]], T.StructField("prediction", T.IntegerType())])
    blocks = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("_blocks"))
    left = with_figures(rows, blocks, keys).withColumn("_block", F.pmod(F.xxhash64(*kept), "_blocks").cast("int")).drop("_blocks")
    right = with_figures(models, blocks, keys).withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")

    def run(part: pa.Table, fitted: pa.Table) -> pa.Table:
        found = np.zeros(0, np.int32)
        if not fitted.num_rows:
            part = part.slice(0, 0)
        if part.num_rows:
            found = score(matrix(part.column("_x"), width), fitted)
        return part.select([*keys, *kept]).append_column("prediction", pa.array(found, pa.int32()))

    # Both sides stem from one table; new names tell their keys apart.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    return left.groupBy(*keys, "_block").cogroup(right.groupBy(*keys, "_block")).applyInArrow(run, schema)
