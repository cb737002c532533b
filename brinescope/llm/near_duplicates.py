"""Near-duplicate documents by HyperMinHash sketches and exact comparison of full shingle sets.

1. Each text becomes a set of word shingles and a sketch: 128 registers, each with the count of leading zeros and ten
   mantissa bits of the smallest hash that fell into it.  Texts with equal sets are one from here on.
2. Bands of registers are hashed.  The smallest document of a band value is its hub, and every other document of the
   value joins the hub's group, so a band value shared by n documents gives n rows, not n * n.  Two documents that
   share any band value meet in a hub's group.
3. In a group, registers are compared in blocks.  Documents with a collision-corrected similarity estimate near the
   threshold or above go on to the comparison of full sets; the others leave.
4. Full sets are compared exactly, and the links that connect a group are returned, at most one per document.

Groups above BLOCK documents are dealt over pairs of blocks, which are separate tasks, so no group has to fit into one
task and none is cut short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinescope.llm.components import checkpointed, connected_components
from brinescope.llm.hashing import mix, shingle_sets, text_slices, word_hashes

REGISTERS = 128
MANTISSA_BITS = 10
BLOCK = 1024
#: Standard deviations that the estimate may lie under the threshold before a pair is given up.
MARGIN = 5.0
#: Chance to miss a pair exactly at the threshold that the band layout may have.
MISS = 1e-6


def band_rows(threshold: float) -> int:
    """Most registers to a band with which a pair at the threshold shares a band but for a chance of MISS."""
    fits = [r for r in range(1, 9) if (1 - threshold ** r) ** (REGISTERS // r) <= MISS]
    return max(fits, default=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed registers of one sorted set of hashes; 0 marks an empty register."""
    out = np.zeros(REGISTERS, dtype=np.uint16)
    shift = np.uint64(64 - int(math.log2(REGISTERS)))
    bucket = (shingles >> shift).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = (shingles[first] & ((np.uint64(1) << shift) - np.uint64(1))) | np.uint64(1)
    bits = rest.astype(np.float64).view(np.uint64)
    exponent = (bits >> np.uint64(52)) - np.uint64(1023)
    zeros = shift - exponent
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    out[bucket[first]] = (zeros << np.uint64(MANTISSA_BITS)) | mantissa
    return out


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, sketch) of every row of docs (doc_id, text); a null or wordless text has no shingle."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, regs = [], [], []
            for _, data, offsets in text_slices(batch.column(1)):
                for s in shingle_sets(*word_hashes(data, offsets), words):
                    sizes.append(len(s))
                    k = np.arange(1, len(s) + 1, dtype=np.uint64)
                    names.append((int(mix(s ^ k).sum(dtype=np.uint64)) - (1 << 63)))
                    regs.append(registers(s).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(regs, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id long, n_shingles long, set_hash long, sketch binary")


def _bands(reps: DataFrame, rows: int) -> DataFrame:
    """(band, doc) for every band of registers that is not all empty."""
    count = REGISTERS // rows

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            regs = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
            regs = regs[:, :rows * count].reshape(len(regs), count, rows).astype(np.uint64)
            key = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), regs.shape[:2])
            for k in range(rows):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + regs[:, :, k])
            doc, band = np.nonzero(regs.any(axis=2))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(key[doc, band].view(np.int64)), pa.array(ids[doc])], ["band", "doc"])

    return reps.select("doc", "sketch").mapInArrow(build, "band long, doc long")


def _hub_groups(reps: DataFrame, rows: int) -> DataFrame:
    """(hub, doc) so that any two documents which share a band value share a hub."""
    bands = _bands(reps, rows)
    hubs = bands.groupBy("band").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = bands.join(hubs.select("band", "hub"), "band").select("hub", "doc").distinct()
    stars = checkpointed(stars)
    # A group whose documents all belong to the group of one smaller hub holds no pair that the other lacks.
    home = stars.groupBy("doc").agg(F.min("hub").alias("home"))
    covered = stars.join(home, "doc").groupBy("hub").agg(F.min("home").alias("low"), F.max("home").alias("high"))
    return stars.join(covered.where("low < high or low = hub").select("hub"), "hub")


def _blocks(groups: DataFrame) -> DataFrame:
    """Deal each group over pairs of blocks (i <= j); a small group is the pair (0, 0)."""
    size = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    dealt = groups.join(size, "hub").withColumn("own", F.pmod(F.xxhash64("doc"), "n").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other")
    return dealt.select("hub", "doc", "own", other).select(
        "hub", "doc", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _plausible(sketch: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows have a partner whose estimated similarity does not rule out the threshold."""
    full = sketch != 0
    filled = full.sum(axis=1)
    out = np.zeros(len(sketch), dtype=bool)
    # Registers of unlike sets agree by chance; the expected number follows from the mantissa's length.
    chance = 0.1699 * REGISTERS / (1 << MANTISSA_BITS)
    for a in range(len(sketch) - 1):
        same = ((sketch[a] == sketch[a + 1:]) & full[a]).sum(axis=1)
        union = filled[a] + filled[a + 1:] - (full[a] & full[a + 1:]).sum(axis=1)
        estimate = (same - chance) / union
        near = estimate >= threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / union) - 1 / union
        out[a] |= near.any()
        out[a + 1:] |= near
    return out


def _links(ids: np.ndarray, sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Edges that connect what is linked by 100 * |a & b| >= threshold * |a | b|, from exact set sizes."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, name, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = count[name] > 1
    column = (np.cumsum(count > 1) - 1)[name[keep]]
    owner = owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, (1 << 23) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), width), dtype=np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    linked = 100 * common >= threshold * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    edges, left = [], np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):
        front = [root] if left[root] else []
        left[root] = False
        while front:
            a = front.pop()
            for b in np.flatnonzero(linked[a] & left).tolist():
                left[b] = False
                edges.append((int(ids[root]), int(ids[b])))
                front.append(b)
    return edges


def near_duplicate_links(docs: DataFrame, reps: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) whose components are those of all pairs with a similarity of at least `percent` per cent."""
    threshold = percent / 100
    keys = ["hub", "i", "j"]
    groups = _blocks(_hub_groups(reps, band_rows(threshold))).join(reps.select("doc", "sketch"), "doc")

    def estimate(table: pa.Table) -> pa.Table:
        regs = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
        return table.select([*keys, "doc"]).filter(pa.array(_plausible(regs, threshold)))

    likely = checkpointed(groups.select(*keys, "doc", "sketch").groupBy(*keys).applyInArrow(
        estimate, "hub long, i int, j int, doc long"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for _, data, offsets in text_slices(batch.column(1))
                    for s in shingle_sets(*word_hashes(data, offsets), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").join(
        likely.select("doc").distinct(), "doc", "left_semi")
    # Rows that repeat an id may differ in text; the one whose set stands for the id is found by its hash.
    sets = wanted.mapInArrow(full_sets, "doc long, shingles binary")

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        edges = _links(ids, sets, percent)
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    return likely.join(sets, "doc").select(*keys, "doc", "shingles").groupBy(*keys).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of docs (doc_id, text).

    Documents are linked when their sets of `words`-word shingles have a Jaccard similarity of at least `percent` per
    cent; component_id is the smallest doc_id that links reach.  A text shorter than a shingle is one shingle.  A null,
    empty or wordless text is linked with nothing, and so is a row without doc_id, whose component_id is null and which
    is kept.  Rows that repeat a doc_id count as one document with all their texts' links.  Other columns are ignored.
    """
    drawn = checkpointed(sketches(docs, words))
    whole = drawn.where("doc_id is not null and n_shingles > 0")
    reps = whole.groupBy("n_shingles", "set_hash").agg(
        F.min("doc_id").alias("doc"), F.first("sketch").alias("sketch"))
    reps = checkpointed(reps)
    links = near_duplicate_links(docs, reps, words, percent)
    # A document that repeats an id with another text ties both texts' sets together.
    same = whole.join(reps.select("n_shingles", "set_hash", "doc"), ["n_shingles", "set_hash"]).select(
        F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    found = connected_components(links.union(same))
    out = drawn.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs without near duplicates: of each component the document with the smallest id stays, once.

    Rows without doc_id and all columns of docs are kept.
    """
    kept = near_duplicates(docs, words, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    one = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.select(*docs.columns).unionByName(docs.where("doc_id is null"))
