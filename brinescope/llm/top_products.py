"""Exact search for the largest inner products, with vectors in buckets of similar length.

A bucket's longest vector bounds what any of its vectors can score.  Divided by that bound, a query's score to beat becomes
a local cosine threshold: above 1, the query skips the bucket; if high, few vectors point the right way and single
coordinates rule out most; if low, only length helps.  What is left is multiplied out in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinescope.llm.components import checkpointed
from brinescope.llm.vectors import CELLS, block_count, both_matrices, compare_blocks, first_of_each, parts, whole_vectors

#: Lengths within a bucket differ by at most a tenth.
RATIO = 0.9
#: Local cosine threshold from which coordinates are tried; below it, their intervals hold nearly every vector.
BY_COORDINATE = 0.7
_FOCUS = 3
_SEED_BYTES = 2 << 20
#: Bounds are widened by this share, so that rounding never rules out a vector.
_SLACK = 1e-5


def _with_thresholds(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """queries with `threshold`, the k-th best score among some of the longest vectors, which the true one can't be below."""
    widest = vectors.agg(F.max(F.octet_length("vector"))).first()[0] or 8
    seeds = vectors.orderBy(F.desc("length"), "vec_id").limit(max(k + 1, _SEED_BYTES // max(8, widest))).toArrow()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.full(batch.num_rows, -np.inf)
            if batch.num_rows and seeds.num_rows > k:
                own, other = both_matrices(pa.Table.from_batches([batch]), seeds)
                scores = own @ other.T
                scores[batch.column("vec_id").to_numpy()[:, None] == seeds.column("vec_id").to_numpy()] = -np.inf
                best = np.partition(scores, -k, axis=1)[:, -k].astype(np.float64)
            yield batch.append_column("threshold", pa.array(best))

    return queries.mapInArrow(run, "vec_id long, vector binary, length double, threshold double")


def _near_by_coordinates(query: np.ndarray, cosine: float, units: np.ndarray) -> np.ndarray:
    """Which unit vectors lie, on the query's largest coordinates, where one with at least that cosine must lie."""
    fits = np.ones(len(units), bool)
    angle = np.arccos(cosine)
    for f in np.argsort(-np.abs(query))[:_FOCUS]:
        own = np.arccos(np.clip(query[f], -1, 1))
        low, high = np.cos(min(np.pi, own + angle)), np.cos(max(0.0, own - angle))
        fits &= (units[:, f] >= low - _SLACK) & (units[:, f] <= high + _SLACK)
    return np.flatnonzero(fits)


def _best_in_bucket(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    rows = rows.sort_by([("length", "descending")])
    own, other = both_matrices(queries, rows)
    ids, query_ids = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    lengths, query_lengths = rows.column("length").to_numpy(), queries.column("length").to_numpy()
    threshold = queries.column("threshold").to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        shortest = np.where(threshold > 0, threshold / query_lengths, 0) * (1 - _SLACK)
        cosine = shortest / lengths[0]
    within = np.searchsorted(-lengths, -shortest, "right")
    by_coordinate = (cosine >= BY_COORDINATE) & (cosine <= 1)
    found = []

    def add(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        other_row = ids[row] != query_ids[query]
        query, row, score = query[other_row], row[other_row], score[other_row]
        at = first_of_each(query, score, ids[row], k)
        found.append((query_ids[query[at]], ids[row[at]], score[at]))

    if by_coordinate.any():
        units = other / np.maximum(lengths, 1e-300)[:, None]
        for q in np.flatnonzero(by_coordinate):
            row = _near_by_coordinates(own[q] / query_lengths[q], min(1.0, cosine[q]), units[:within[q]])
            score = other[row] @ own[q]
            row, score = row[score >= threshold[q]], score[score >= threshold[q]]
            add(np.full(len(row), q), row, score)
    by_length = np.flatnonzero(~by_coordinate & (within > 0))
    step = max(1, CELLS // len(ids))
    for start in range(0, len(by_length), step):
        chosen = by_length[start:start + step]
        scores = own[chosen] @ other[:within[chosen].max()].T
        query, row = np.nonzero(scores >= threshold[chosen, None])
        add(chosen[query], row, scores[query, row])
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2].astype(np.int64)})


def top_products(rows: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the k other rows (vec_id, embedding) with the largest products.

    Components become floor(scale * x) first; scores are their inner products.  Equal scores are ranked by vec_id.  Shorter
    vectors count as ending in zeros.  Which rows take part says `whole_vectors`; a query with fewer than k other rows gets
    all of them.  `is_query` is a condition on vec_id.  Scores are exact up to 2 ** 53.
    """
    bucket = F.when(F.col("length") > 0, F.floor(F.log("length") / F.log(F.lit(RATIO)))).cast("int")
    vectors = checkpointed(whole_vectors(rows, scale).drop("label").withColumn("bucket", F.coalesce(bucket, F.lit(1 << 30))))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    buckets = vectors.groupBy("bucket").agg(parts(F.sum(F.octet_length("vector")), cores).alias("blocks"), F.max("length").alias("longest"))
    queries = checkpointed(_with_thresholds(vectors.where(is_query).select("vec_id", "vector", "length"), vectors, k))
    # The catalogue of buckets has a row for each tenth of length, at most a few thousand over all doubles.
    reach = F.col("length") * F.col("longest") * (1 + _SLACK) >= F.col("threshold")
    sent = queries.join(F.broadcast(buckets), reach).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = vectors.join(F.broadcast(buckets.select("bucket", "blocks")), "bucket").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    keys = ["bucket", "block"]
    best = compare_blocks(sent.select(*keys, "vec_id", "vector", "length", "threshold"), dealt.select(*keys, "vec_id", "vector", "length"),
                          keys, block_count(queries), lambda a, b: _best_in_bucket(a, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
