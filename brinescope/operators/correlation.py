"""Pearson correlations over pairwise-complete rows, and rankings of them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: What is kept of each pair of columns: the number of rows with both values and, over these rows, means, sums of squared
#: and multiplied departures from them, and extremes.
_KEPT = ("n", "mean_a", "mean_b", "aa", "bb", "ab", "min_a", "max_a", "min_b", "max_b")
#: Groups whose sums a task holds before it passes them on.
_GROUPS_HELD = 256


def _pair_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The kept figures of every column of a with every column of b, from matrix products of values and masks."""
    has_a, has_b = np.isfinite(a), np.isfinite(b)
    fill = [np.where(has, x, 0) for x, has in ((a, has_a), (b, has_b))]
    at_a, at_b = (f.sum(axis=0) / np.maximum(has.sum(axis=0), 1) for f, has in zip(fill, (has_a, has_b), strict=True))
    da, db = np.where(has_a, a - at_a, 0), np.where(has_b, b - at_b, 0)
    ma, mb = has_a.astype(float), has_b.astype(float)
    n, sum_a, sum_b = ma.T @ mb, da.T @ mb, ma.T @ db
    rows = np.maximum(n, 1)
    low_a, high_a, low_b, high_b = (np.empty(n.shape) for _ in range(4))
    for j in range(b.shape[1]):
        both = has_a & has_b[:, j:j + 1]
        for out, x, worst, pick in ((low_a, a, np.inf, np.min), (high_a, a, -np.inf, np.max),
                                    (low_b, b[:, j:j + 1], np.inf, np.min), (high_b, b[:, j:j + 1], -np.inf, np.max)):
            out[:, j] = pick(np.where(both, x, worst), axis=0, initial=worst)
    return np.stack([n, at_a[:, None] + sum_a / rows, at_b + sum_b / rows, (da * da).T @ mb - sum_a ** 2 / rows, ma.T @ (db * db) - sum_b ** 2 / rows,
                     da.T @ db - sum_a * sum_b / rows, low_a, high_a, low_b, high_b])


def _merged(parts: np.ndarray) -> np.ndarray:
    """The figures of all rows from those of its parts, along the first axis."""
    n, mean_a, mean_b, aa, bb, ab, *ends = np.moveaxis(parts, 1, 0)
    total = n.sum(axis=0)
    all_a, all_b = ((n * m).sum(axis=0) / np.maximum(total, 1) for m in (mean_a, mean_b))
    off_a, off_b = mean_a - all_a, mean_b - all_b
    return np.stack([total, all_a, all_b, (aa + n * off_a ** 2).sum(axis=0), (bb + n * off_b ** 2).sum(axis=0), (ab + n * off_a * off_b).sum(axis=0),
                     ends[0].min(axis=0), ends[1].max(axis=0), ends[2].min(axis=0), ends[3].max(axis=0)])


def _correlations(df: DataFrame, keys: Sequence[str], left: Sequence[str], right: Sequence[str]) -> DataFrame:
    """(keys, a, b, n, r) for every column of left with every column of right, over the rows where both have a value.

    r is null for fewer than two rows or where either side is constant on them.  Tasks add up matrix products of their own
    rows; one row for each task and group is shuffled.
    """
    keys, left, right = list(keys), list(left), list(right)
    shape = (len(_KEPT), len(left), len(right))
    fields = [df.schema[k] for k in keys]
    sums = T.StructType([*fields, T.StructField("_sums", T.ArrayType(T.DoubleType()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}

        def passed_on() -> pa.RecordBatch:
            columns = [pa.array([k[i] for k in held], kind) for i, kind in enumerate(kinds)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([s.ravel() for s in held.values()], pa.list_(pa.float64()))], sums.names)

        for batch in batches:
            kinds = [batch.schema.field(i).type for i in range(len(keys))]
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[len(keys):]]).astype(float)
            names = list(zip(*[c.to_pylist() for c in batch.columns[:len(keys)]], strict=True))
            known = {name: i for i, name in enumerate(dict.fromkeys(names))}
            own = np.fromiter((known[n] for n in names), np.int64, len(names))
            order = np.argsort(own, kind="stable")
            for name, rows in zip(known, np.split(order, np.searchsorted(own[order], np.arange(1, len(known)))), strict=False):
                part = _pair_sums(values[rows, :len(left)], values[rows, len(left):])
                held[name] = _merged(np.stack([held[name], part])) if name in held else part
            if len(held) > _GROUPS_HELD:
                yield passed_on()
                held.clear()
        if held:
            yield passed_on()

    def finish(group: tuple, parts: pa.Table) -> pa.Table:
        figures = dict(zip(_KEPT, _merged(np.array(parts.column("_sums").to_pylist()).reshape(-1, *shape)), strict=True))
        varies = (figures["n"] > 1) & (figures["min_a"] < figures["max_a"]) & (figures["min_b"] < figures["max_b"])
        scale = np.sqrt(np.maximum(figures["aa"] * figures["bb"], 0))
        varies &= scale > 0
        r = np.clip(figures["ab"] / np.where(varies, scale, 1), -1, 1)
        # Sums over the same pairs may be rounded differently; both orders of a pair take one value.
        r = (np.triu(r) + np.triu(r, 1).T if left == right else r).ravel()
        a, b = np.repeat(left, len(right)), np.tile(right, len(left))
        columns = [pa.array([k.as_py()] * len(a), parts.schema.field(i).type) for i, k in enumerate(group)]
        return pa.table([*columns, pa.array(a), pa.array(b), pa.array(figures["n"].ravel().astype(np.int64)), pa.array(r, mask=~varies.ravel())],
                        [*keys, "a", "b", "n", "r"])

    values = [F.col(c).cast("double").alias(f"_{side}{i}") for side, names in (("a", left), ("b", right)) for i, c in enumerate(names)]
    schema = T.StructType([*fields, T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("r", T.DoubleType())])
    return df.select(*keys, *values).mapInArrow(add, sums).groupBy(*keys).applyInArrow(finish, schema)


def correlation_matrix(df: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """(keys, a, b, n, r) for every ordered pair of distinct variables, each over the rows where both exist."""
    return _correlations(df, keys, variables, variables).where("a <> b")


def target_correlation(df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str,
                       name: str = "feature") -> DataFrame:
    """(keys, feature, n, r) of each feature against one target."""
    return _correlations(df, keys, features, [target]).select(*keys, F.col("a").alias(name), "n", "r")


def supported(corr: DataFrame, min_pairs: int = 100) -> DataFrame:
    """Correlations resting on more than min_pairs complete pairs and defined."""
    return corr.where((F.col("n") > min_pairs) & F.col("r").isNotNull())


def signed_extremes(corr: DataFrame, keys: Sequence[str], k: int = 5, name: str = "feature") -> DataFrame:
    """Ranks 1..k by r descending ('top') and ascending ('bottom'), ties by name."""
    keys = list(keys)
    defined = corr.where(F.col("r").isNotNull())
    top = Window.partitionBy(*keys).orderBy(F.col("r").desc(), F.col(name))
    bottom = Window.partitionBy(*keys).orderBy(F.col("r").asc(), F.col(name))
    t = defined.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k).withColumn("side", F.lit("top"))
    b = defined.withColumn("rank", F.row_number().over(bottom)).where(F.col("rank") <= k).withColumn("side", F.lit("bottom"))
    return t.unionByName(b).select(*keys, "side", F.col("rank").cast("int"), name, "r")


def top_absolute(corr: DataFrame, keys: Sequence[str], k: int = 15, name: str = "feature") -> DataFrame:
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.abs(F.col("r")).desc(), F.col(name))
    out = corr.where(F.col("r").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return out.select(*keys, F.col("rank").cast("int"), name, "r")


def top_by_sign(corr: DataFrame, keys: Sequence[str], k_pos: int = 15, k_neg: int = 5, name: str = "feature") -> DataFrame:
    keys = list(keys)
    pos_w = Window.partitionBy(*keys).orderBy(F.col("r").desc(), F.col(name))
    neg_w = Window.partitionBy(*keys).orderBy(F.col("r").asc(), F.col(name))
    pos = (corr.where(F.col("r") > 0).withColumn("rank", F.row_number().over(pos_w)).where(F.col("rank") <= k_pos)
           .withColumn("sign", F.lit("positive")))
    neg = (corr.where(F.col("r") < 0).withColumn("rank", F.row_number().over(neg_w)).where(F.col("rank") <= k_neg)
           .withColumn("sign", F.lit("negative")))
    return pos.unionByName(neg).select(*keys, "sign", F.col("rank").cast("int"), name, "r")


def top_predictor(corr: DataFrame, key_rows: DataFrame, keys: Sequence[str], name: str = "feature") -> DataFrame:
    """Strongest |r| per key (ties by name), or ('N/A', 0) for keys without one."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.abs(F.col("r")).desc(), F.col(name))
    ranked = corr.where(F.col("r").isNotNull()).withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
    out = key_rows.select(*keys).distinct().join(ranked.select(*keys, name, "r"), keys, "left")
    return out.select(*keys, F.coalesce(F.col(name), F.lit("N/A")).alias(name),
                      F.coalesce(F.col("r"), F.lit(0.0)).alias("r"))


def submatrix(matrix: DataFrame, chosen: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matrix rows with both ends in the chosen set, plus a diagonal (r = 1) per chosen variable.

    chosen holds (keys, variable); counts holds (keys, variable, n) non-NULL counts.
    """
    keys = list(keys)
    a = chosen.withColumnRenamed("variable", "a")
    b = chosen.withColumnRenamed("variable", "b")
    off = matrix.join(a, [*keys, "a"], "left_semi").join(b, [*keys, "b"], "left_semi")
    diag = chosen.join(counts, [*keys, "variable"], "left").select(
        *keys, F.col("variable").alias("a"), F.col("variable").alias("b"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), F.lit(1.0).alias("r"))
    return off.select(*keys, "a", "b", "n", "r").unionByName(diag)
