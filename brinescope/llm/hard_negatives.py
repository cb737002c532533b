"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Both steps are threshold joins.  A row is indexed by its first components only, in descending order of weight; the rest is
left out where lengths show that a pair which meets there alone can't reach the threshold.  Partial scores add up over the
index, pairs are dropped when the lengths of what remains can't lift them to the threshold, and the others are multiplied
out.  Thresholds start high and fall until each window holds enough rows or its lower end is reached.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinescope.llm.components import checkpointed
from brinescope.llm.vectors import CELLS, block_count, both_matrices, compare_blocks, first_of_each, whole_vectors

#: Rows whose scores suggest the first threshold of each window; results don't depend on them.
_PROBES = 256
#: Components that are indexed or left out together.
_PANEL = 8
#: Bounds are widened by this share, so that rounding never drops a pair.
_SLACK = 1e-5


class _Index:
    """Rows of a block, ordered so that the components with the most weight come first."""

    def __init__(self, rows: np.ndarray) -> None:
        self.order = np.argsort(-np.square(rows, dtype=np.float64).sum(axis=0), kind="stable")
        self.rows = np.ascontiguousarray(rows[:, self.order])
        self.depths = np.append(np.arange(0, rows.shape[1], _PANEL), rows.shape[1])
        self.rest = self._rests(self.rows)

    def _rests(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector the length of what follows each depth."""
        squares = np.square(vectors, dtype=np.float64)[:, ::-1].cumsum(axis=1)[:, ::-1]
        return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))[:, self.depths])

    def join(self, queries: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all pairs with a score of at least the query's level, by ascending query."""
        queries = queries[:, self.order]
        rest = self._rests(queries)
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.where(level[:, None] > 0, rest / level[:, None], np.inf).max(axis=0)
            covered = np.isfinite(reach) & (self.rest * reach * (1 + _SLACK) < 1)
        covered[:, -1] = True
        indexed = np.argmax(covered, axis=1)
        found = []
        for depth in np.unique(indexed[indexed > 0]):
            at, upto = np.flatnonzero(indexed == depth), self.depths[depth]
            score = queries[:, :upto] @ self.rows[at, :upto].T
            bound = (rest[:, depth] * (1 + 2 * _SLACK)).astype(score.dtype)[:, None] * self.rest[at, depth].astype(score.dtype)
            query, row = np.nonzero(score + bound >= level.astype(score.dtype)[:, None])
            exact = score[query, row].astype(np.float64)
            if upto < self.rows.shape[1]:
                exact += np.einsum("ij,ij->i", queries[query, upto:], self.rows[at[row], upto:], dtype=np.float64)
            keep = exact >= level[query]
            found.append((query[keep], at[row[keep]], exact[keep]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        query, row, score = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(query, kind="stable")
        return query[order], row[order], score[order]


def _fill_windows(queries: np.ndarray, query_ids: np.ndarray, low: np.ndarray, high: np.ndarray, index: _Index, ids: np.ndarray,
                  allowed: np.ndarray | None, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(query, window, row, score) of the first `most` rows in each query's windows [low, high], other than the query itself.

    low and high have a row for each query and a column for each window; a window with low > high is empty.  allowed
    numbers the labels: queries take only rows whose label differs; None allows every row.
    """
    probes = index.rows[::max(1, len(ids) // _PROBES)]
    guess = np.sort(queries[:, index.order] @ probes.T, axis=1)
    step = max(1, -(-4 * most * len(probes) // len(ids)))
    level = np.full(low.shape, np.inf)
    pending, found = low <= high, []
    while pending.any():
        active = np.flatnonzero(pending.any(axis=1))
        for w in range(low.shape[1]):
            place = (guess[active] <= high[active, w, None]).sum(axis=1) - step
            level[active, w] = np.where(place >= 0, np.maximum(guess[active, np.maximum(place, 0)], low[active, w]), low[active, w])
        lowest = np.where(pending, level, np.inf).min(axis=1)[active]
        query, row, score = index.join(queries[active], lowest)
        query = active[query]
        keep = ids[row] != query_ids[query]
        if allowed is not None:
            keep &= allowed[0][query] != allowed[1][row]
        query, row, score = query[keep], row[keep], score[keep]
        for w in range(low.shape[1]):
            inside = np.flatnonzero(pending[query, w] & (score >= low[query, w]) & (score <= high[query, w]))
            inside = inside[first_of_each(query[inside], score[inside], ids[row[inside]], most)]
            # Every row from `lowest` up was seen, so a full window is final, and so is one searched down to its lower end.
            done = pending[:, w] & (np.bincount(query[inside], minlength=len(queries)) >= most)
            done[active] |= pending[active, w] & (lowest <= low[active, w])
            inside = inside[done[query[inside]]]
            found.append((query[inside], np.full(len(inside), w), row[inside], score[inside]))
            pending[done, w] = False
        step *= 4
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _positives(anchors: pa.Table, rows: pa.Table, most: int) -> pa.Table:
    """The best rows of each anchor's own label within a block."""
    own, other = both_matrices(anchors, rows)
    anchor_ids, ids = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
    anchor_labels, labels = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
    order = np.argsort(labels, kind="stable")
    found = []
    for label in np.intersect1d(anchor_labels, labels):
        member = order[np.searchsorted(labels[order], label):np.searchsorted(labels[order], label, "right")]
        index, mine = _Index(other[member]), np.flatnonzero(anchor_labels == label)
        for part in np.array_split(mine, -(-len(mine) * len(member) // CELLS)):
            query, _, row, score = _fill_windows(own[part], anchor_ids[part], np.full((len(part), 1), -np.inf), np.full((len(part), 1), np.inf),
                                                 index, ids[member], None, most)
            found.append((anchor_ids[part[query]], ids[member[row]], score))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 3
    return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(("anchor_id", "positive_id", "positive_score"), columns, strict=True)})


def _negatives(anchors: pa.Table, rows: pa.Table, most: int) -> pa.Table:
    """The best rows of other labels within a block, for each window of each anchor."""
    own, other = both_matrices(anchors, rows)
    anchor_ids, ids = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
    windows = anchors.column("windows").to_pylist()
    shape = (len(windows), max(map(len, windows)))
    low, high, positive = np.full(shape, np.inf), np.full(shape, -np.inf), np.zeros(shape, np.int64)
    for k, row in enumerate(windows):
        for w, window in enumerate(row):
            low[k, w], high[k, w], positive[k, w] = window["low"], window["high"], window["positive_id"]
    index, found = _Index(other), []
    anchor_labels, labels = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
    for part in np.array_split(np.arange(len(own)), -(-len(own) * len(ids) // CELLS)):
        query, window, row, score = _fill_windows(own[part], anchor_ids[part], low[part], high[part], index, ids,
                                                  (anchor_labels[part], labels), most)
        found.append((anchor_ids[part[query]], positive[part[query], window], ids[row], score))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
    return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "negative_score"), map(pa.array, columns), strict=True)))


def _ranked(found: DataFrame, keys: list[str], score: str, row: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                        scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from rows (vec_id, embedding, label).

    An anchor's positives are the first rows of its own label by score; `is_anchor` is a condition on vec_id.  For each
    positive, the negatives are the first rows of other labels whose score lies between the two percentages of the
    positive's; a positive with a score below zero has none.  Scores are inner products of floor(scale * x), equal ones are
    ranked by vec_id.  Which rows take part says `whole_vectors`; a row without label takes no part.
    """
    vectors = checkpointed(whole_vectors(rows, scale, F.col("label")))
    blocks = block_count(vectors, rows.sparkSession.sparkContext.defaultParallelism)
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    anchors = vectors.where(is_anchor)
    groups = block_count(anchors)
    same = compare_blocks(anchors.select("*", everywhere), dealt, ["block"], groups, lambda a, b: _positives(a, b, positives),
                          "anchor_id long, positive_id long, positive_score long")
    best = checkpointed(_ranked(same, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    low, high = (F.col("positive_score") * p / 100 for p in percent)
    window = F.struct("positive_id", F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high"))
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    other = compare_blocks(anchors.join(windows, "vec_id").select("*", everywhere), dealt, ["block"], groups, lambda a, b: _negatives(a, b, negatives),
                           "anchor_id long, positive_id long, negative_id long, negative_score long")
    ranked = _ranked(other, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
