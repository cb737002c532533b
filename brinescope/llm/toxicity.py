"""Toxicity classifier that does not react to which group a text mentions.

A logistic regression over the presence of words and of word beginnings, which stand for inflected forms.  Besides the
labelled texts it sees counterfactuals: the same texts with a group's name exchanged for another group's.  A penalty on the difference between the two scores keeps the names
themselves from carrying weight, so neutral mentions of a group are not taken for abuse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brinescope.llm.components import checkpointed
from brinescope.llm.hashing import IS_LETTER, prefix_sums, span_hashes, text_slices, word_spans

#: Most labelled rows that the classifier is fitted on, the ones with the smallest hash of doc_id.
TRAINING_ROWS = 20_000
#: Words kept as features: those whose presence differs most between toxic and other texts.
FEATURES = 4_096
#: Least chi-square of a feature; with a million candidates, chance alone goes up to about this.
CHANCE = 25.0
#: Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 6)
_BUCKET_BITS = 20

#: Names of groups that can stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("immigrants", "refugees", "natives", "foreigners"), ("old", "young"), ("disabled", "blind", "deaf"),
)


def _feature_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every word and word beginning of a slice, with repeats; buckets of one word stand in a row."""
    starts, ends, bounds = word_spans(data, offsets, IS_LETTER)
    sums = prefix_sums(data, lower=True)
    found = [span_hashes(sums, starts, ends)] + [span_hashes(sums, starts, np.minimum(ends, starts + k)) for k in BEGINNINGS]
    bucket = (np.stack(found, axis=1) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return bucket.ravel(), np.repeat(text, bucket.shape[1])


def _term_buckets(terms: Sequence[str]) -> np.ndarray:
    """A row for each term: the buckets of the word and of its beginnings."""
    _, data, offsets = next(text_slices(pa.array(list(terms), pa.large_string())))
    if (np.diff(word_spans(data, offsets, IS_LETTER)[2]) != 1).any():
        raise ValueError("identity terms are single words of letters")
    return _feature_buckets(data, offsets)[0].reshape(len(terms), -1).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word bucket; the score of a text is the logistic function of bias plus the weights of its words."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for _, data, offsets in text_slices(column):
            bucket, text = _feature_buckets(data, offsets)
            at = np.flatnonzero(self.weights[bucket])
            once = np.unique(text[at] << _BUCKET_BITS | bucket[at])
            z = self.bias + np.bincount(once >> _BUCKET_BITS, self.weights[once & ((1 << _BUCKET_BITS) - 1)], len(offsets) - 1)
            out.append(1 / (1 + np.exp(-z)))
        return np.concatenate(out)


def _word_buckets(rows: DataFrame) -> DataFrame:
    """(label, buckets) of the training texts: each text's distinct word buckets."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch.column(1)):
                bucket, text = _feature_buckets(data, offsets)
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                found += [np.unique(bucket[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "buckets"])

    return rows.select("label", "text").mapInArrow(extract, "label int, buckets binary")


def _telling_buckets(texts: DataFrame, most: int) -> np.ndarray:
    """The buckets whose presence differs most between toxic and other texts, at most `most`; tasks count their own texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << _BUCKET_BITS), np.int64)
        for batch in batches:
            for label, buckets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[int(label == 1), np.frombuffer(buckets, np.int32)] += 1
        held = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen.sum(axis=0)[held]), pa.array(seen[1, held])], ["bucket", "seen", "toxic"])

    totals = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("t")).select(((F.col("t") + 0.5) / (F.col("n") + 1)).alias("r"))
    rate = totals.first().r
    counts = texts.mapInArrow(count, "bucket long, seen long, toxic long").groupBy("bucket").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    signal = F.pow(F.col("toxic") - F.col("seen") * rate, 2) / (F.col("seen") * rate * (1 - rate))
    return counts.where("seen >= 3").orderBy(signal.desc(), "bucket").limit(most).toArrow().column("bucket").to_numpy()


def _only(texts: DataFrame, known: np.ndarray) -> pa.Table:
    """(label, buckets) on the driver, with those of `known` alone."""
    wanted = np.zeros(1 << _BUCKET_BITS, bool)
    wanted[known] = True
    packed = np.packbits(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).astype(bool)
        for batch in batches:
            own = (np.frombuffer(b, np.int32) for b in batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b[wanted[b]].tobytes() for b in own], pa.binary())], ["label", "buckets"])

    return texts.mapInArrow(run, "label int, buckets binary").toArrow()


def fit(buckets: Sequence[np.ndarray], labels: np.ndarray, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        features: int = FEATURES, fairness: float = 1.0, ridge: float = 2.0) -> ToxicityModel:
    """Fit the classifier on texts given as distinct word buckets; without both classes it scores every text alike."""
    weights, n = np.zeros(1 << _BUCKET_BITS), max(1, len(labels))
    rate = (labels.sum() + 0.5) / (n + 1)
    bias = float(np.log(rate / (1 - rate)))
    if not 0 < labels.sum() < n:
        return ToxicityModel(weights, bias)
    sizes = np.array([len(b) for b in buckets])
    flat, owner = np.concatenate(buckets).astype(np.int64), np.repeat(np.arange(n), sizes)
    seen = np.bincount(flat, minlength=len(weights))
    toxic = np.bincount(flat, labels[owner], minlength=len(weights))
    signal = np.where(seen >= 3, (toxic - seen * rate) ** 2 / np.maximum(seen * rate * (1 - rate), 1e-9), 0)
    chosen = np.argsort(-signal, kind="stable")[:features]
    chosen = chosen[signal[chosen] > CHANCE]
    width = 1 + len(BEGINNINGS)
    groups = [_term_buckets(terms) for terms in identity_terms]
    swaps = np.array([(a, b) for t in groups for a in t for b in t if a[0] != b[0]], dtype=np.int64).reshape(-1, 2, width)
    chosen = np.unique(np.concatenate([chosen, swaps.ravel()]))
    column = np.full(len(weights), -1)
    column[chosen] = np.arange(len(chosen))
    use = column[flat] >= 0
    x, row, y = column[flat[use]], owner[use], labels.astype(float)
    k, w = len(chosen), np.zeros(len(chosen))
    # Counterfactuals: a text with one term becomes one with another, and its score moves by the difference of all features
    # of the two.  A short word is its own beginning and counts once.
    terms = column[swaps]
    part = np.array([-1, 1])[:, None] / (swaps[..., None] == swaps[..., None, :]).sum(axis=-1)
    pull = fairness * (1 + seen[swaps[:, 0, 0]])
    # Steps are scaled by each weight's own curvature and damped, as words of one text move together.
    stiff = ridge + np.bincount(terms.ravel(), np.repeat(pull, 2 * width) * 2 * width, k)
    mass = np.bincount(x, minlength=k) * rate * (1 - rate)
    momentum, lean = np.zeros(k), 0.0
    for _ in range(300):
        p = 1 / (1 + np.exp(-(bias + np.bincount(row, w[x], n))))
        gap = p - y
        tilt = pull * (w[terms] * part).sum(axis=(1, 2))
        slope = np.bincount(x, gap[row], k) + ridge * w + np.bincount(terms.ravel(), (part * tilt[:, None, None]).ravel(), k)
        momentum = 0.8 * momentum - 0.15 * slope / (mass + stiff)
        lean = 0.8 * lean - 0.15 * gap.sum() / (n * rate * (1 - rate))
        w, bias = w + momentum, bias + lean
        if np.abs(momentum).max(initial=0) < 1e-4 and abs(lean) < 1e-4:
            break
    weights[chosen] = w
    return ToxicityModel(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
          identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on at most `rows` labelled documents, chosen by a hash of doc_id.

    labels has doc_id and toxic (0 or 1); rows with a null in either are left out, and of a repeated doc_id one label
    counts, the highest.  docs has doc_id and text.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max("toxic").cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = checkpointed(_word_buckets(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))))
    terms = np.concatenate([_term_buckets(t).ravel() for t in identity_terms]) if identity_terms else np.zeros(0, np.int64)
    drawn = _only(texts, np.union1d(_telling_buckets(texts, FEATURES), terms))
    buckets = [np.frombuffer(b, dtype=np.int32) for b in drawn.column("buckets").to_pylist()]
    return fit(buckets, drawn.column("label").to_numpy().astype(np.int64), identity_terms)


def _in_tasks(docs: DataFrame, model: ToxicityModel, use: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """use(batch, scores of its column `text`) for all rows of docs."""
    used = np.flatnonzero(model.weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, model.weights[used], model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, bias = shared.value
        weights = np.zeros(1 << _BUCKET_BITS)
        weights[used] = values
        own = ToxicityModel(weights, bias)
        for batch in batches:
            yield use(batch, own.scores(batch.column("text")))

    return docs.mapInArrow(run, schema)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of docs, from its whole text; a null text scores as an empty one."""
    def scored(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return _in_tasks(docs.select(F.col("doc_id").cast("long"), "text"), model, scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of docs that score under the threshold, with all their columns.

    Each row is judged by its own text, also one without doc_id or one that repeats a doc_id.
    """
    return _in_tasks(docs, model, lambda batch, scores: batch.filter(pa.array(scores < threshold)), docs.schema)
