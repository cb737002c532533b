"""Remove passages that earlier documents hold already, by matching fingerprints of windows.

Two documents share a passage if they share a window of LENGTH bytes.  Sending a hash for every window would take many times
the size of the corpus, so windows are grouped by their seed: the short string in a window that has the smallest hash.  Equal
windows have equal seeds.

1. Neighbouring windows with the same seed are compared as one string, their context, by its 64-bit hash.  Inside a shared
   passage the contexts agree, and one comparison settles all their windows.
2. Only where a seed has different contexts, at the ends of passages and by chance, each window is compared by itself.

Documents are worked on in blocks, ranges of doc_id.  For either step, a block sends each distinct hash once, by hash range;
the answer says whether an earlier block has sent it.  So a passage that very many documents share costs a row for each
block and not for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinescope.llm.hashing import prefix_sums, span_hashes, text_slices

LENGTH = 50
SEED = 20
#: Text of a block and of a range of hashes, in bytes.
BLOCK_BYTES, RANGE_BYTES = 2 << 20, 4 << 20
#: Text whose windows are hashed at a time; each byte takes about a hundred bytes of memory meanwhile.
SLICE = 1 << 18
#: Most blocks; beyond it, blocks grow.  Their bounds are sent to every task.
MOST_BLOCKS = 1 << 16
#: Contexts of one seed that a block sends; with more, it compares their windows instead.
MOST_CONTEXTS = 16
_U = np.uint64
_LOW = _U(0xFFFFFFFF)


@dataclass
class _Slice:
    """Windows of some whole texts, in runs that share a seed: windows first .. last of document `row`."""

    row: int
    offsets: np.ndarray
    sums: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seed: np.ndarray
    context: np.ndarray

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, number of the run) of every window of the chosen runs."""
        size = self.last[runs] - self.first[runs] + 1
        run = np.repeat(np.flatnonzero(runs), size)
        return self.first[run] + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size), run

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        return span_hashes(self.sums, starts, starts + LENGTH)


def _slices(column: pa.ChunkedArray) -> Iterator[_Slice]:
    for row, data, offsets in text_slices(column, SLICE):
        n = len(data)
        starts = np.arange(max(0, n - LENGTH + 1))
        sums = prefix_sums(data)
        if not len(starts):
            none = np.zeros(0, np.int64)
            yield _Slice(row, offsets, sums, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
            continue
        seeds = np.arange(n - SEED + 1)
        # A seed's place fills the low bits of its rank, so the first of equal seeds is the smallest.
        place = _U((1 << n.bit_length()) - 1)
        rank = span_hashes(sums, seeds, seeds + SEED) & ~place | seeds.astype(np.uint64)
        width, least = 1, rank
        while width * 2 <= LENGTH - SEED + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = LENGTH - SEED + 1 - width
        least = np.minimum(least[:len(starts)], least[rest:rest + len(starts)])
        text = np.searchsorted(offsets, starts, "right") - 1
        inside = np.flatnonzero(starts + LENGTH <= offsets[text + 1])
        least, text = least[inside], text[inside]
        new = np.ones(len(inside), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        first = inside[new]
        last = inside[np.append(np.flatnonzero(new)[1:], len(inside)) - 1] if len(inside) else first
        at = (least[new] & place).astype(np.int64)
        yield _Slice(row, offsets, sums, text[new], first, last, span_hashes(sums, at, at + SEED),
                     span_hashes(sums, first, last + LENGTH))


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> _U(40)) * _U(ranges) >> _U(24)).astype(np.int64)


def _sent(range_of: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in the order in which they are sent, with their ranges."""
    order = np.lexsort((keys, range_of))
    range_of, keys = range_of[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (range_of[1:] != range_of[:-1])
    return range_of[new], keys[new]


def _sent_contexts(seed: np.ndarray, context: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As _sent, for whole hashes of contexts by the range of their seed, with the lower half of the seed's hash.

    A seed with very many contexts is sent as one key, its own hash, that stands for all of them.
    """
    order = np.lexsort((context, seed))
    seed, context = seed[order], context[order]
    other = np.ones(len(seed), dtype=bool)
    other[1:] = seed[1:] != seed[:-1]
    new = other.copy()
    new[1:] |= context[1:] != context[:-1]
    group = np.cumsum(other) - 1
    many = (np.bincount(group, new) > MOST_CONTEXTS)[group] if len(group) else new
    new &= ~many | other
    seed, keys = seed[new], np.where(many, seed, context)[new]
    range_of = _range_of(seed, ranges)
    order = np.lexsort((keys, range_of))
    return range_of[order], keys[order], (seed[order] & _LOW).astype(np.uint32)


def _messages(block: int, range_of: np.ndarray, keys: np.ndarray, seeds: np.ndarray | None = None) -> pa.Table:
    cuts = np.flatnonzero(np.diff(range_of, prepend=-1))
    parts = lambda x: pa.array([k.tobytes() for k in np.split(x, cuts[1:])] if len(cuts) else [], pa.binary())
    out = {"range": pa.array(range_of[cuts]), "block": pa.array(np.full(len(cuts), block)), "keys": parts(keys)}
    return pa.table(out if seeds is None else out | {"seeds": parts(seeds)})


def _answer(table: pa.Table) -> pa.Table:
    """For each key of each block: 1 if an earlier block sent it, plus 2 if its seed has other contexts as well."""
    blocks = table.column("block").to_numpy()
    parts = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
    keys, block = np.concatenate(parts), np.repeat(blocks, [len(p) for p in parts])
    order = np.lexsort((block, keys))
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    flags = np.empty(len(keys), np.uint8)
    flags[order] = ~new
    if "seeds" in table.column_names:
        seeds = np.frombuffer(b"".join(table.column("seeds").to_pylist()), np.uint32)
        first = np.empty(len(keys), dtype=bool)
        first[order] = new
        _, group = np.unique(seeds, return_inverse=True)
        flags += 2 * (np.bincount(group, first) > 1)[group].astype(np.uint8)
    return pa.table({"block": table.column("block"), "range": table.column("range"),
                     "flags": pa.array([f.tobytes() for f in np.split(flags, np.cumsum([len(p) for p in parts])[:-1])], pa.binary())})


def _flags(answers: pa.Table, step: int) -> np.ndarray:
    own = sorted((r["range"], r["flags"]) for r in answers.to_pylist() if r["step"] == step)
    return np.frombuffer(b"".join(f for _, f in own), np.uint8)


def _lookup(range_of: np.ndarray, keys: np.ndarray, sent: tuple[np.ndarray, np.ndarray], flags: np.ndarray) -> np.ndarray:
    """The answers to keys; 0 for a key that was not sent."""
    if not len(sent[1]):
        return np.zeros(len(keys), np.uint8)
    out, bounds = np.zeros(len(keys), np.uint8), np.flatnonzero(np.diff(sent[0], prepend=-1, append=-2))
    order = np.argsort(range_of, kind="stable")
    lows = np.searchsorted(range_of[order], sent[0][bounds[:-1]], "left")
    highs = np.searchsorted(range_of[order], sent[0][bounds[:-1]], "right")
    for a, b, low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), lows.tolist(), highs.tolist(), strict=True):
        mine, known = order[low:high], sent[1][a:b]
        at = np.minimum(np.searchsorted(known, keys[mine]), b - a - 1)
        out[mine] = np.where(known[at] == keys[mine], flags[a:b][at], 0)
    return out


def _earlier_here(keys: np.ndarray, other: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a document of the same block with a smaller id has the same key pair."""
    order = np.lexsort((doc, other, keys))
    a, b, d = keys[order], other[order], doc[order]
    new = np.ones(len(a), dtype=bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    out = np.empty(len(a), dtype=bool)
    out[order] = d > d[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(a) else False
    return out


class _Block:
    """One block's runs with what is known of them after the first step."""

    def __init__(self, texts: pa.Table, answers: pa.Table, ranges: int):
        self.doc = texts.column("order").to_numpy()
        self.slices = list(_slices(texts.column("text")))
        joined = lambda name: np.concatenate([getattr(s, name) for s in self.slices])
        seed, context = joined("seed"), joined("context")
        doc = np.concatenate([self.doc[s.row + s.text] for s in self.slices])
        range_of = _range_of(seed, ranges)
        sent, flags = _sent_contexts(seed, context, ranges)[:2], _flags(answers, 1)
        own = _lookup(range_of, context, sent, flags)
        many = _lookup(range_of, seed, sent, flags | 4) & 4 > 0
        self.known = (own & 1 > 0) & ~many
        self.mixed = ((own & 2 > 0) | many) & ~self.known
        self.known |= _earlier_here(seed, context, doc)
        cuts = np.cumsum([0, *(len(s.first) for s in self.slices)])
        self.parts = list(zip(self.slices, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))

    def open_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(hash, document) of the windows that the second step compares."""
        found = []
        for s, a, b in self.parts:
            starts, run = s.windows(self.mixed[a:b])
            found.append((s.hashes(starts), self.doc[s.row + s.text[run]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of docs (doc_id, text).

    A byte is removed if it lies in a string of 50 bytes that also starts in a document with a smaller doc_id; strings do not
    cross documents and are judged on the input.  spans are the removed runs (start, end) in bytes of the UTF-8 text, and
    kept is what remains, as bytes, since a passage may end inside a character.  A null text is empty.  Rows that repeat a
    doc_id are not compared with each other; a row without doc_id comes after all others.  Extra columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    blocks, ranges = min(MOST_BLOCKS, 1 + size // BLOCK_BYTES), int(1 + size // RANGE_BYTES)
    shares = [k / blocks for k in range(1, blocks)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 100 * blocks).alias("b")).first().b if shares else []
    bounds = np.array(bounds or [], dtype=np.int64)

    @F.pandas_udf("int")
    def block_of(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, order.to_numpy(), "left").astype(np.int32))

    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), last).alias("order"), "text")
    # All three passes over the texts read one shuffle.
    texts = texts.withColumn("block", block_of("order")).repartition(max(1, int(blocks)), "block")
    messages, answers = "range long, block long, keys binary", "block long, range long, flags binary"

    def send_contexts(key: tuple, table: pa.Table) -> pa.Table:
        runs = [(s.seed, s.context) for s in _slices(table.column("text"))]
        seed, context = (np.concatenate(x) for x in zip(*runs, strict=True))
        return _messages(key[0].as_py(), *_sent_contexts(seed, context, ranges))

    def send_windows(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        hashes, _ = _Block(table, known, ranges).open_windows()
        return _messages(key[0].as_py(), *_sent(_range_of(hashes, ranges), hashes))

    def remove(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        block = _Block(table, known, ranges)
        hashes, doc = block.open_windows()
        range_of = _range_of(hashes, ranges)
        again = _lookup(range_of, hashes, _sent(range_of, hashes), _flags(known, 2)) & 1 > 0
        again |= _earlier_here(hashes, hashes, doc)
        sizes, spans, kept, used = [], [], [], 0
        for (s, a, b), (_, data, offsets) in zip(block.parts, text_slices(table.column("text"), SLICE), strict=True):
            starts, _ = s.windows(block.mixed[a:b])
            single = starts[again[used:used + len(starts)]]
            used += len(starts)
            whole = block.known[a:b]
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, np.concatenate([single, s.first[whole]]), 1)
            np.add.at(edge, np.concatenate([single, s.last[whole]]) + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = gone[low:high]
                turns = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist()
                sizes.append(high - low)
                spans.append([{"start": x, "end": y} for x, y in zip(turns[::2], turns[1::2], strict=True)])
                kept.append(data[low:high][~own].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": table.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()), "spans": pa.array(spans, kind),
                         "kept": pa.array(kept, pa.binary())})

    by_block = texts.groupBy("block")
    first = by_block.applyInArrow(send_contexts, f"{messages}, seeds binary").groupBy("range").applyInArrow(_answer, answers)
    first = first.select(F.col("block").cast("int").alias("block"), "range", F.lit(1).alias("step"), "flags")
    second = by_block.cogroup(first.groupBy("block")).applyInArrow(send_windows, messages).groupBy("range").applyInArrow(_answer, answers)
    second = second.select(F.col("block").cast("int").alias("block"), "range", F.lit(2).alias("step"), "flags")
    return by_block.cogroup(first.union(second).groupBy("block")).applyInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
