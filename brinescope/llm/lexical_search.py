"""Ranked lexical search: the documents that score highest for each of a set of items.

Each task keeps the posting lists of its own documents, so a frequent term is spread over all tasks.  A long list is cut
into blocks of similar documents, and a block's summary holds the largest contribution of each term in it.  An item skips a
block when even that summary scores below its k-th best document so far; other blocks are scored document by document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brinescope.llm.components import checkpointed
from brinescope.llm.hashing import IS_LETTER, text_slices, word_hashes
from brinescope.llm.vectors import first_of_each

#: Bytes of terms: letters, digits and every byte of a character beyond ASCII.
IS_TERM = IS_LETTER.copy()
IS_TERM[ord("0"):ord("9") + 1] = True

#: Items searched in one pass over the documents, and the most bytes of their texts.
ITEMS, ITEM_BYTES = 1000, 16 << 20
#: Postings that a task holds at a time.
POSTINGS = 1 << 21
#: A list with fewer documents than this is scored whole; longer ones are cut into blocks of about this size.
BLOCK = 64
_SKETCH = 64


@dataclass
class _Items:
    """A group of items: the terms of all, by descending weight, and which of them each item has."""

    ids: list[int | None]
    terms: list[np.ndarray]
    hashes: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Items:
        hashes: dict[int | None, list[np.ndarray]] = {}
        ids = rows.column("item_id").to_pylist()
        for row, data, offsets in text_slices(rows.column("text")):
            found, bounds = word_hashes(data, offsets, IS_TERM)
            for k in range(len(offsets) - 1):
                hashes.setdefault(ids[row + k], []).append(found[bounds[k]:bounds[k + 1]])
        own = [np.unique(np.concatenate(h)) for h in hashes.values()]
        known = np.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64)
        return cls(list(hashes), [np.searchsorted(known, o) for o in own], known)

    def reordered(self, order: np.ndarray) -> _Items:
        place = np.argsort(order)
        return _Items(self.ids, [np.sort(place[t]) for t in self.terms], self.hashes[order])


def _postings(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): the number of terms of each document, and which of `hashes` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for _, data, offsets in text_slices(batch.column(1)):
                found, bounds = word_hashes(data, offsets, IS_TERM)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
                at = np.minimum(np.searchsorted(hashes, found), max(0, len(hashes) - 1))
                known = hashes[at] == found if len(hashes) else np.zeros(len(found), bool)
                key, count = np.unique(text[known] * max(1, len(hashes)) + at[known], return_counts=True)
                ends = np.searchsorted(key, np.arange(1, len(offsets) - 1) * max(1, len(hashes)))
                sizes.append(np.diff(bounds))
                terms += [t.tobytes() for t in np.split((key % max(1, len(hashes))).astype(np.int32), ends)]
                counts += [c.tobytes() for c in np.split(count.astype(np.int32), ends)]
            n = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                                             ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms binary, counts binary")


def _document_frequency(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term; every task counts its own, and one row a term comes back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(size, np.int64)
        for batch in batches:
            count += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held])], ["term", "df"])

    rows = postings.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    out = np.zeros(size, np.int64)
    out[rows.column("term").to_numpy()] = rows.column("df").to_numpy()
    return out


class _Documents:
    """Some documents with their terms' contributions, by document and by term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, gains: np.ndarray, weights: np.ndarray) -> None:
        self.ids, self.terms, self.gains = ids, terms, gains
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(terms, kind="stable")
        self.lists, self.list_starts = owner[order], np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights))
        held = np.flatnonzero(np.diff(self.list_starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(gains[order], self.list_starts[held])
        # Similar documents get similar sketches: each term adds its share to one of a few places.
        place = owner * _SKETCH + terms * 40_503 % 65_521 % _SKETCH
        sketch = np.bincount(place, gains * weights[terms], len(ids) * _SKETCH).reshape(-1, _SKETCH)
        self.sketch = (sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def holding(self, term: int) -> np.ndarray:
        return self.lists[self.list_starts[term]:self.list_starts[term + 1]]

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all entries of docs, and to which of docs each belongs."""
        size = self.starts[docs + 1] - self.starts[docs]
        owner = np.repeat(np.arange(len(docs)), size)
        return np.arange(len(owner)) + np.repeat(self.starts[docs] - np.cumsum(size) + size, size), owner

    def blocks(self, docs: np.ndarray) -> tuple[np.ndarray, int]:
        """The block of each of docs: that of the most similar among evenly spaced ones."""
        centres = self.sketch[docs[::BLOCK]]
        return np.argmax(self.sketch[docs] @ centres.T, axis=1), len(centres)


class _Best:
    """The k best documents of each item so far."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * items
        self.level = np.ones(items)

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        keep = scores >= self.level[item]
        if keep.any():
            ids, scores = (np.concatenate([a, b[keep]]) for a, b in zip(self.found[item], (ids, scores), strict=True))
            at = first_of_each(np.zeros(len(ids), np.int64), scores, ids, self.k)
            self.found[item] = ids[at], scores[at]
            if len(at) == self.k:
                self.level[item] = scores[at[-1]]


def _search(docs: _Documents, items: _Items, weights: np.ndarray, best: _Best) -> None:
    """Add what docs hold to the best of each item.

    Terms come by descending weight.  A document not yet met when a term's turn comes holds only terms from there on, so an
    item is done once all its remaining terms together can't reach its level.
    """
    column = np.zeros(len(weights), np.int64)
    users: dict[int, list[tuple[int, float]]] = {}
    for item, terms in enumerate(items.terms):
        left = np.cumsum((weights[terms] * docs.most[terms])[::-1])[::-1]
        for term, rest in zip(terms[left >= best.level[item]].tolist(), left.tolist(), strict=False):
            users.setdefault(term, []).append((item, rest))
    met = np.zeros((len(items.ids), len(docs.ids)), bool)
    for term in sorted(users):
        holding = docs.holding(term)
        active = [item for item, rest in users[term] if rest >= best.level[item]]
        if not len(holding) or not active:
            continue
        reached = np.ones((len(active), 1), bool)
        block = np.zeros(len(holding), np.int64)
        if len(holding) > 2 * BLOCK:
            block, count = docs.blocks(holding)
            columns = np.unique(np.concatenate([items.terms[i] for i in active]))
            column[:] = -1
            column[columns] = np.arange(len(columns))
            at, owner = docs.entries(holding)
            known = column[docs.terms[at]] >= 0
            at, owner = at[known], owner[known]
            summary = np.zeros(count * len(columns))
            np.maximum.at(summary, block[owner] * len(columns) + column[docs.terms[at]], docs.gains[at].astype(np.float64))
            wanted = np.zeros((len(active), len(columns)))
            for k, item in enumerate(active):
                wanted[k, column[items.terms[item]]] = weights[items.terms[item]]
            reached = wanted @ summary.reshape(count, -1).T >= best.level[active][:, None]
        own = np.zeros(len(weights))
        for k, item in enumerate(active):
            new = holding[reached[k, block] & ~met[item, holding]]
            if not len(new):
                continue
            met[item, new] = True
            at, owner = docs.entries(new)
            own[items.terms[item]] = weights[items.terms[item]]
            # Sums of whole numbers below 2 ** 53 are exact in doubles.
            scores = np.bincount(owner, own[docs.terms[at]] * docs.gains[at], len(new)).astype(np.int64)
            own[items.terms[item]] = 0
            best.add(item, docs.ids[new], scores)


def _search_group(docs: DataFrame, rows: pa.Table, k: int) -> DataFrame:
    items = _Items.of(rows)
    postings = checkpointed(_postings(docs, items.hashes))
    count, total = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = _document_frequency(postings, len(items.hashes))
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in df.tolist()], np.float64)
    order = np.argsort(-weights, kind="stable")
    items, weights, place = items.reordered(order), weights[order], np.argsort(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting, held = _Best(len(items.ids), k), [], 0

        def flush() -> None:
            table = pa.Table.from_batches(waiting)
            terms, tf = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int32).astype(np.int64) for c in ("terms", "counts"))
            sizes = np.array([len(t) // 4 for t in table.column("terms").to_pylist()])
            long = np.repeat(10 + 90 * table.column("n").to_numpy() * count // max(1, total), sizes)
            gains = 1_000_000_000 * tf // (1000 * tf + 8 * long)
            _search(_Documents(table.column("doc_id").to_numpy(), sizes, place[terms], gains, weights), items, weights, best)

        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                waiting.append(batch.slice(start, 2048))
                held += sum(len(t) for t in waiting[-1].column("terms").to_pylist()) // 4
                if held >= POSTINGS:
                    flush()
                    waiting, held = [], 0
        if waiting:
            flush()
        item = np.repeat(np.arange(len(items.ids)), [len(ids) for ids, _ in best.found])
        ids, scores = (np.concatenate([f[c] for f in best.found] or [np.zeros(0, np.int64)]) for c in range(2))
        yield pa.RecordBatch.from_arrays([pa.array([items.ids[i] for i in item], pa.int64()), pa.array(ids), pa.array(scores)],
                                         ["item_id", "doc_id", "score"])

    return postings.where("doc_id is not null and n > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item (item_id, text) its k best documents (doc_id, text) with a score above 0.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z taken as a-z.  A term counts more the fewer documents
    hold it, less with each repetition, and less in long documents.  All documents count in these statistics.  Equal scores
    are ranked by doc_id.  Null texts have no terms.  A row without doc_id counts in the statistics only; rows that repeat a
    doc_id are documents of their own.  Rows that repeat an item_id are one item with the terms of all, null included.
    Items are searched in groups of 1,000, one pass over the documents each.
    """
    rows = items.select(F.col("item_id").cast("long"), "text")
    size, volume = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-size // ITEMS), -(-volume // ITEM_BYTES))
    found = None
    for group in range(groups):
        part = _search_group(docs, rows.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow(), k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
