"""Vectors as whole numbers, dealt over blocks so that a set of query rows can be compared with every row.

Products of whole numbers are exact, so results do not depend on the order in which components are added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most bytes of vectors that a task holds of either side.
BLOCK_BYTES = 32 << 20
#: Cells of the score matrix that a task fills at a time.
CELLS = 1 << 22


def whole_vectors(rows: DataFrame, scale: int, label: Column | None = None) -> DataFrame:
    """(vec_id, label, vector, length) of rows (vec_id, embedding): each component x becomes floor(scale * x).

    A vector takes no part when it is null, holds a null, infinite or undefined component, or one that scaling makes
    infinite; neither does a row without vec_id, nor one without label where a label is given.  Rows that repeat a vec_id
    count as one, that with the smallest bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().astype(np.int64)
            flat = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore", invalid="ignore"):
                flat = np.floor(flat * scale)
            row = np.repeat(np.arange(len(sizes)), sizes)
            good = np.asarray(vectors.is_valid()) & (np.bincount(row, ~np.isfinite(flat), len(sizes)) == 0)
            flat, row = flat[good[row]], row[good[row]]
            length = np.sqrt(np.bincount(row, np.square(flat), len(sizes)))[good]
            ends = np.concatenate([[0], np.cumsum(sizes[good])]).astype(np.int32) * flat.itemsize
            packed = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(flat)])
            mask = pa.array(good)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(mask), batch.column(1).filter(mask), packed, pa.array(length)], ["vec_id", "label", "vector", "length"])

    chosen = rows.select(F.col("vec_id").cast("long"), (F.lit(0) if label is None else label).cast("long").alias("label"),
                         F.col("embedding").cast("array<double>")).where("vec_id is not null and label is not null")
    read = chosen.mapInArrow(run, "vec_id long, label long, vector binary, length double")
    return read.groupBy("vec_id").agg(F.min(F.struct("vector", "label", "length")).alias("v")).select("vec_id", "v.label", "v.vector", "v.length")


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones end in zeros."""
    rows = [np.frombuffer(v, np.float64) for v in column.to_pylist()]
    out = np.zeros((len(rows), max([width, *map(len, rows)])))
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def both_matrices(a: pa.Table, b: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of two tables with the same width, in single precision where that is exact.

    No sum of products exceeds the product of two vectors' lengths, so below 2 ** 24 every one is a whole number that
    single precision holds.  Double precision is exact up to 2 ** 53.
    """
    left, right = matrix(a.column("vector")), matrix(b.column("vector"))
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    longest = np.max(a.column("length").to_numpy()) * np.max(b.column("length").to_numpy())
    kind = np.float32 if longest < 1 << 24 else np.float64
    return left.astype(kind), right.astype(kind)


def first_of_each(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of each owner's first `most` entries by descending score, then ascending id; owner must ascend."""
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    keep = np.ones(len(owner), bool)
    ends = np.append(starts[1:], len(owner))
    for a, b in zip(*(x[ends - starts > 64 * most] for x in (starts, ends)), strict=True):
        edge = np.partition(score[a:b], b - a - most)[b - a - most]
        better = score[a:b] > edge
        ties = np.flatnonzero(score[a:b] == edge)
        wanted = most - np.count_nonzero(better)
        better[ties[np.argpartition(ids[a:b][ties], wanted - 1)[:wanted]]] = True
        keep[a:b] = better
    at = np.flatnonzero(keep)
    at = at[np.lexsort((ids[at], -score[at], owner[at]))]
    return at[np.arange(len(at)) - np.searchsorted(owner[at], owner[at]) < most]


def parts(total_bytes: Column, cores: int = 1) -> Column:
    """Into how many blocks to deal vectors of that many bytes: blocks that fit a task, and enough to keep the cores busy."""
    for_cores = F.least(F.lit(float(cores)), total_bytes / (1 << 20))
    return F.greatest(F.lit(1.0), F.ceil(total_bytes / BLOCK_BYTES), F.ceil(for_cores)).cast("int")


def block_count(vectors: DataFrame, cores: int = 1) -> int:
    """The number of blocks for all of vectors."""
    return vectors.agg(parts(F.coalesce(F.sum(F.octet_length("vector")), F.lit(0)), cores)).first()[0]


def compare_blocks(queries: DataFrame, rows: DataFrame, keys: list[str], groups: int, kernel: Callable[[pa.Table, pa.Table], pa.Table],
                   schema: str) -> DataFrame:
    """kernel(queries, rows) for each block of rows named by `keys` and each of `groups` groups of queries.

    Both sides carry the keys; queries are repeated for every block that they have to see, and rows for each group.
    """
    empty = pa.table({name: pa.array([], kind) for name, kind in
                      ((f.split()[0], {"long": pa.int64(), "double": pa.float64()}[f.split()[1]]) for f in schema.split(", "))})

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        return kernel(a, b) if a.num_rows and b.num_rows else empty

    # Both sides may stem from one table; new names tell their columns apart.
    left = queries.select(*[F.col(c).alias(c) for c in queries.columns], F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"))
    right = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return left.groupBy(*keys, "group").cogroup(right.groupBy(*keys, "group")).applyInArrow(run, schema)
