"""Token ids in training order: shuffled fixed-length sequences in binary shards that a trainer reads front to back.

Texts are tokenized, joined with an end token and cut into sequences of equal length.  A keyed permutation (a Feistel
network over whole numbers, walked until it falls inside the range) gives each sequence its place in the training order.
A shard holds a range of places, its sequences in order at a fixed stride, so the n-th starts at byte n * stride, and
reading can resume anywhere.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brinescope.llm.components import checkpointed
from brinescope.llm.hashing import mix, prefix_sums, span_hashes, text_slices

#: How the rank files split texts before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that goes into one shard, in UTF-8 bytes.
SHARD_BYTES = 64 << 20
#: Bits for the number of a sequence within its input partition.
PLACE_BITS = 34


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and how many bytes each id stands for."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("shards", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), \
        np.array([len(b) for b, _ in sorted(table.items(), key=lambda x: x[1])])


class PieceTokenizer:
    """Byte-pair encoding that encodes each distinct piece of text once.

    The split pattern always cuts before a single ASCII space that stands between two visible ASCII characters, so texts
    are cut there first, and equal pieces share their ids.  Ids are the same as for whole texts.  Known pieces lie in a
    table addressed by the top bits of their hash; a piece whose place is taken is encoded again in each slice.
    """

    TABLE_BITS = 22
    MOST_IDS = 64_000_000

    def __init__(self, ranks: bytes):
        self.encoding, self.id_bytes = _encoding(ranks)
        self.end = len(self.id_bytes)
        self._forget()

    def _forget(self) -> None:
        self.names = np.zeros(1 << self.TABLE_BITS, np.uint64)
        self.begins = np.zeros(1 << self.TABLE_BITS, np.int32)
        self.sizes = np.zeros(1 << self.TABLE_BITS, np.int32)
        self.ids = np.zeros(0, np.uint16)

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has.

        Pieces are encoded as one text where its split is sure to fall between them: at a space with plain neighbours.
        """
        text = b"".join(pieces)
        data, ends = np.frombuffer(text, np.uint8), np.cumsum([len(p) for p in pieces])
        starts = np.concatenate([[0], ends[:-1]])
        plain = (data > 0x20) & (data < 0x7F)
        long = ends - starts > 1
        safe = np.zeros(len(pieces) + 1, dtype=bool)
        safe[[0, -1]] = True
        safe[1:-1] = long[1:] & (data[starts[1:]] == 0x20) & plain[np.minimum(starts[1:] + 1, len(data) - 1)] & plain[starts[1:] - 1]
        ids, size = [], np.zeros(len(pieces), np.int64)
        cuts = np.flatnonzero(safe)
        # Runs between safe cuts are mostly single pieces; neighbouring ones go into one call.
        single = np.diff(cuts) == 1
        runs = np.flatnonzero(np.diff(single.astype(np.int8), prepend=-1, append=-1))
        for a, b in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
            if single[a]:
                found = self.encoding.encode_to_numpy(text[starts[cuts[a]]:ends[cuts[b] - 1]].decode())
                until = np.searchsorted(np.cumsum(self.id_bytes[found]), ends[cuts[a]:cuts[b]] - starts[cuts[a]], "right")
                size[cuts[a]:cuts[b]] = np.diff(until, prepend=0)
                ids.append(found)
            else:
                for k in range(cuts[a], cuts[b]):
                    ids.append(self.encoding.encode_to_numpy(pieces[k].decode()))
                    size[k] = len(ids[-1])
        return np.concatenate(ids).astype(np.uint16), size

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first id in the table, number of ids, first piece of each text) of a slice's pieces in order."""
        if len(self.ids) > self.MOST_IDS:
            self._forget()
        # Bytes beyond ASCII may belong to other white space, so only plain visible characters count as neighbours.
        plain = (data > 0x20) & (data < 0x7F)
        cut = np.zeros(len(data), dtype=bool)
        cut[1:-1] = (data[1:-1] == 0x20) & plain[:-2] & plain[2:]
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        names = span_hashes(prefix_sums(data), starts, ends)
        place = (names >> np.uint64(64 - self.TABLE_BITS)).astype(np.int64)
        begin, size = self.begins[place], self.sizes[place]
        new = np.flatnonzero(self.names[place] != names)
        if len(new):
            distinct, first, inverse = np.unique(names[new], return_index=True, return_inverse=True)
            first, raw = new[first], data.tobytes()
            ids, found = self._encode([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            at = (len(self.ids) + np.cumsum(found) - found).astype(np.int32)
            self.ids = np.concatenate([self.ids, ids])
            begin[new], size[new] = at[inverse], found[inverse]
            free = np.flatnonzero(self.names[place[first]] == 0)
            free = free[np.unique(place[first[free]], return_index=True)[1]]
            spot = place[first[free]]
            self.names[spot], self.begins[spot], self.sizes[spot] = distinct[free], at[free], found[free]
        return begin, size, np.searchsorted(starts, offsets)

    def streams(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice: the ids of all texts in a row, each closed by the end token, and the length of each text."""
        for _, data, offsets in text_slices(column):
            begin, size, bounds = self._pieces(data, offsets)
            total = np.concatenate([[0], np.cumsum(size)])
            length = total[bounds[1:]] - total[bounds[:-1]] + 1
            out = np.full(int(length.sum()), self.end, dtype=np.uint16)
            text = np.repeat(np.arange(len(length)), np.diff(bounds))
            # Each piece's ids follow one another both in the table and in the stream.
            source = np.repeat(begin - total[:-1], size) + np.arange(int(total[-1]))
            out[np.repeat(text, size) + np.arange(int(total[-1]))] = self.ids[source]
            yield out, length


@lru_cache(maxsize=1)
def piece_tokenizer(ranks: bytes) -> PieceTokenizer:
    """The tokenizer of this process; what it knows serves all tasks that the process runs."""
    return PieceTokenizer(ranks)


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slots of the sequences `index` among `count`: a one-to-one shuffle of 0 .. count - 1 that depends on key only."""
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, 7, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out, walk = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while walk.any():
        left, right = out[walk] >> half, out[walk] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[walk] = left << half | right
        walk[walk] = out[walk] >= np.uint64(count)
    return out.astype(np.int64)


def write_token_shards(docs: DataFrame, ranks: bytes, path: str, length: int = 2048, shard_bytes: int = SHARD_BYTES,
                       key: int = 1) -> DataFrame:
    """Write docs (doc_id, text) as shards under `path`; return (slot, shard, byte_offset, n_tokens, doc_ids) by sequence.

    Shards are raw little-endian 16-bit ids, `length` to a sequence.  The last sequence of each input partition is filled
    up with zeros, and n_tokens says how many ids are real.  doc_ids lists the documents that a sequence holds parts of,
    in order; one without doc_id is left out of the list but not of the shards.  A null or empty text is an end token
    alone.  Repeated rows are written again, and no rows give no shard.  Extra columns are ignored.

    A sequence's place among all possible ones (partition, number) is permuted, each shard takes an equal range of places,
    and slots count the places that are filled.  So texts are tokenized once, and no task needs to know the others' counts.
    A shard is written under a name of its own and then renamed, so a repeated task replaces it with the same bytes.
    """
    if len(ranks.splitlines()) >= 1 << 16:
        raise ValueError("ids of this vocabulary do not fit into 16 bits")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    text_bytes = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    # English and most other text takes about half as many bytes in 16-bit ids as in UTF-8, or a little more.
    shards = max(1, round(text_bytes / shard_bytes))
    rows = docs.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long"), "text")
    places = max(1, docs.rdd.getNumPartitions()) << PLACE_BITS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, at = piece_tokenizer(shared.value), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            base, ids, row = batch.column(0)[0].as_py() << PLACE_BITS, batch.column(1), 0
            for tokens, sizes in tokenizer.streams(batch.column(2)):
                last = at + len(tokens)
                edges = np.unique(np.concatenate([[at], np.arange(-(-at // length) * length, last, length), [last]]))
                first, stop = edges[:-1], edges[1:]
                place = permuted(base + first // length, places, key)
                closes = at + np.cumsum(sizes)
                low, high = np.searchsorted(closes, first, "right"), np.searchsorted(closes, stop - 1, "right")
                yield pa.RecordBatch.from_arrays([
                    pa.array((place // -(-places // shards)).astype(np.int32)), pa.array(place),
                    pa.array((first % length).astype(np.int32)),
                    pa.array([tokens[a - at:b - at].tobytes() for a, b in zip(first, stop, strict=True)], pa.binary()),
                    pa.array([[i for i in ids.slice(row + a, b - a + 1).to_pylist() if i is not None]
                              for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.list_(pa.int64())),
                ], ["shard", "place", "start", "tokens", "doc_ids"])
                at, row = last, row + len(sizes)

    pieces = rows.mapInArrow(cut, "shard int, place long, start int, tokens binary, doc_ids array<long>")
    placed = pieces.repartition(shards, "shard").sortWithinPartitions("shard", "place", "start")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        out = shard = place = None
        name, number, size, held, done = "", 0, 0, [], []

        def close_sequence() -> None:
            nonlocal number, size, held
            if place is not None:
                out.write(bytes(2 * (length - size)))
                done.append((shard, number * length * 2, size, list(dict.fromkeys(held))))
                number += 1
            size, held = 0, []

        def close_shard() -> None:
            if out is not None:
                out.close()
                store.move(name, f"{folder}/{shard_name(shard)}")

        def report() -> pa.RecordBatch:
            columns = zip(*done, strict=True) if done else ([],) * 4
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                               ["shard", "byte_offset", "n_tokens", "doc_ids"])
            done.clear()
            return batch

        for batch in batches:
            for s, p, _, tokens, docs_in in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if p != place:
                    close_sequence()
                    if s != shard:
                        close_shard()
                        shard, number, name = s, 0, f"{folder}/.{shard_name(s)}.{uuid.uuid4().hex}"
                        out = store.open_output_stream(name)
                    place = p
                out.write(tokens)
                size += len(tokens) // 2
                held += docs_in
            yield report()
        close_sequence()
        close_shard()
        yield report()

    written = checkpointed(placed.mapInArrow(write, "shard int, byte_offset long, n_tokens int, doc_ids array<long>"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    first = written.groupBy("shard").agg(F.count("*").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("first"))
    slot = F.col("first") + (F.col("byte_offset") / (2 * length)).cast("long")
    return written.join(first, "shard").select(slot.alias("slot"), "shard", "byte_offset", "n_tokens", "doc_ids")


def shard_name(shard: int) -> str:
    return f"tokens-{shard:08d}.bin"


def read_sequences(path: str, first: int = 0, length: int = 2048) -> Iterator[np.ndarray]:
    """Sequences from slot `first` on in training order, each shard read from front to back."""
    store, folder = fs.FileSystem.from_uri(path)
    stride, slot = 2 * length, 0
    files = store.get_file_info(fs.FileSelector(folder))
    for info in sorted((f for f in files if f.base_name.startswith("tokens-")), key=lambda f: f.base_name):
        count = info.size // stride
        if first < slot + count:
            with store.open_input_file(info.path) as shard:
                shard.seek(max(0, first - slot) * stride)
                for _ in range(max(first, slot), slot + count):
                    yield np.frombuffer(shard.read(stride), dtype="<u2")
        slot += count


def load_ranks(spark: SparkSession, path: str) -> bytes:
    """Contents of a rank file, read through Spark, so that it may lie in any store the cluster reads."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)
