"""Benchmark decontamination: find test items inside documents, allowing for edited words.

An item of n words may differ in a share of its words, its error budget e.  Cut into e + 1 pieces, at least one piece of
a copy within budget is unchanged, so exact piece hits find every candidate.  A bit-parallel edit distance over words
then decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinescope.llm.hashing import powers, span_hashes, text_slices, word_hashes

#: Most benchmark text, in characters, that is sent to the tasks at once; a larger benchmark is matched in several passes.
PASS_CHARS = 32_000_000
_FILTER_BITS = 22


@dataclass
class _Items:
    """Benchmark items with their pieces, grouped by piece length in words."""

    ids: list[int]
    words: list[np.ndarray]
    budgets: list[int]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _run_sums(words: np.ndarray) -> np.ndarray:
    """Running hash over words, so that the hash of any run of words takes constant time."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(len(words) + 1)[0][:len(words)], out=sums[1:])
    return sums


def _prepare(rows: list, error_share: float, min_words: int) -> _Items:
    items, found = _Items([], [], [], {}), {}
    for row in rows:
        _, data, offsets = next(text_slices(pa.array([row.text], pa.large_string())))
        words, _ = word_hashes(data, offsets)
        if len(words) < min_words:
            continue
        budget = int(len(words) * error_share)
        cuts = np.linspace(0, len(words), budget + 2).astype(int)
        sums = _run_sums(words)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            name = int(span_hashes(sums, np.array([a]), np.array([b]))[0])
            found.setdefault(int(b - a), []).append((name, len(items.ids), int(a)))
        items.ids.append(row.item_id)
        items.words.append(words)
        items.budgets.append(budget)
    for size, pieces in found.items():
        pieces.sort()
        items.pieces[size] = tuple(np.array(x, dtype=t) for x, t in zip(
            zip(*pieces, strict=True), (np.uint64, np.int64, np.int64), strict=True))
    return items


def edit_distance_within(pattern: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits between pattern and any run of text, by Myers' bit-parallel recurrence."""
    m = len(pattern)
    where: dict[int, int] = {}
    for i, w in enumerate(pattern.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score = full, 0, m
    best = m
    for w in text.tolist():
        eq = where.get(w, 0)
        vertical = eq | minus
        diagonal = (((eq & plus) + plus) ^ plus) | eq
        up = minus | (full & ~(diagonal | plus))
        down = plus & diagonal
        score += bool(up & top) - bool(down & top)
        # A match may start anywhere in the text, so row 0 never costs anything.
        up, down = up << 1 & full, down << 1 & full
        plus = down | (full & ~(vertical | up))
        minus = up & vertical
        best = min(best, score)
    return best


def _matches(words: np.ndarray, bounds: np.ndarray, items: _Items, filters: dict[int, np.ndarray]) -> list[tuple[int, int, int, int]]:
    """(text, item, first word, edits) of every item found in the texts of one slice; the closest place of each item."""
    sums = _run_sums(words)
    starts, candidates = np.arange(len(words)), set()
    for size, (names, item, offset) in items.pieces.items():
        n = len(words) - size + 1
        if n <= 0:
            continue
        runs = span_hashes(sums, starts[:n], starts[size:size + n] if size + n <= len(words) else starts[:n] + size)
        maybe = np.flatnonzero(filters[size][runs >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(names, runs[maybe], "left"), np.searchsorted(names, runs[maybe], "right")
        for at, a, b in zip(maybe[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
            text = int(np.searchsorted(bounds, at, "right")) - 1
            if at + size <= bounds[text + 1]:
                candidates.update((text, int(item[k]), at - int(offset[k])) for k in range(a, b))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    done: dict[tuple[int, int], int] = {}
    for text, item, at in sorted(candidates):
        budget = items.budgets[item]
        if done.get((text, item), -1) == at:
            continue
        done[text, item] = at
        first, end = max(int(bounds[text]), at - budget), min(int(bounds[text + 1]), at + len(items.words[item]) + budget)
        edits = edit_distance_within(items.words[item], words[first:end])
        if edits <= budget and (edits, at) < best.get((text, item), (budget + 1, 0)):
            best[text, item] = (edits, at)
    return [(text, item, max(0, at - int(bounds[text])), edits) for (text, item), (edits, at) in best.items()]


def _item_passes(docs: DataFrame, benchmark: DataFrame, error_share: float, min_words: int) -> list[Callable[[pa.Array], tuple[list[int], list[tuple]]]]:
    """Functions that find benchmark items in a column of texts: (rows, (item_id, first_word, edits) of each).

    Each looks for a part of the items that fits a task.
    """
    wanted = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    passes = max(1, -(-int(wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS))
    out = []
    for k in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().collect()
        shared = docs.sparkSession.sparkContext.broadcast(_prepare(sorted(rows), error_share, min_words))
        filters: dict[int, np.ndarray] = {}

        def search(column: pa.Array, shared=shared, filters=filters) -> tuple[list[int], list[tuple]]:
            items = shared.value
            for size, (names, _, _) in items.pieces.items():
                if size not in filters:
                    filters[size] = np.zeros(1 << _FILTER_BITS, dtype=bool)
                    filters[size][names >> np.uint64(64 - _FILTER_BITS)] = True
            rows, found = [], []
            for row, data, offsets in text_slices(column):
                for text, item, first, edits in _matches(*word_hashes(data, offsets), items, filters):
                    rows.append(row + text)
                    found.append((items.ids[item], first, edits))
            return rows, found

        out.append(search)
    return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.15, min_words: int = 5) -> DataFrame:
    """(doc_id, item_id, first_word, edits) for every benchmark item (item_id, text) that a document (doc_id, text) holds.

    Words are separated by white space and compared with A-Z as a-z; up to `error_share` of an item's words may be
    changed, missing or added.  An item that stands in a document several times is reported once, at its closest copy.
    Items under `min_words` words, null texts and null item ids match nothing; a document without doc_id is reported
    with a null.  Repeated rows are reported again.  Extra columns are ignored.
    """
    out = None
    for search in _item_passes(docs, benchmark, error_share, min_words):
        def report(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, found = search(batch.column(1))
                if rows:
                    cols = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *cols],
                                                     ["doc_id", "item_id", "first_word", "edits"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            report, "doc_id long, item_id long, first_word long, edits long")
        out = part if out is None else out.unionByName(part)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.15, min_words: int = 5) -> DataFrame:
    """The rows of docs that hold no benchmark item, with all their columns.

    Each row is judged by its own text, also one without doc_id or one that repeats a doc_id.
    """
    for search in _item_passes(docs, benchmark, error_share, min_words):
        def keep(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[search(batch.column("text"))[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
