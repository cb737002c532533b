"""Personal data in texts: patterns for well-formed items, and a skip-chain conditional random field for the rest.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers exactly.  The field labels every word
with a digit or an at sign.  Its potentials score a word by its form and neighbours, tie words that follow each other,
and tie a word to the last one of the same form anywhere earlier in the document, so a number that is damaged in one
place takes the label it has in another.  Labels come from loopy message passing over the whole document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinescope.llm.hashing import text_slices

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field is fitted on: those with the smallest hash of doc_id among the ones with a digit or at sign.
TRAINING_ROWS = 4_000
#: Least probability at which the field adds a span.
CONFIDENCE = 0.95

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@][^\x20\x09-\x0D]*")
_SPACE = " \t\n\v\f\r"
_FEATURE_BITS = 14
_NONE = len(KINDS)


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their at signs, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the well-formed items, by start and kind; kinds are numbers into KINDS."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _candidates(text: str) -> list[tuple[int, int]]:
    """Words with a digit or an at sign, without the punctuation around them."""
    out, last = [], 0
    for m in _MARK.finditer(text):
        start = m.start()
        while start > last and text[start - 1] not in _SPACE:
            start -= 1
        last = m.end()
        word = text[start:last]
        begin = len(word) - len(word.lstrip(",;:!?\"'<>[]{}|"))
        out.append((start + begin, start + len(word.rstrip(".,;:!?\"'<>[]{}|"))))
    return [(a, b) for a, b in out if a < b]


def _form(word: str) -> str:
    """The word with letters and digits replaced by their class, digit runs kept at length."""
    return re.sub(r"[A-Za-z\x80-\U0010ffff]+", "a", re.sub("[0-9]", "9", word[:64]))


@dataclass
class _Graph:
    """All candidate words of some texts: their features, the pairs that are tied, and where each stands."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _graph(texts: list[str]) -> _Graph:
    row, start, end, features, chain, skip = [], [], [], [], [], []
    for k, text in enumerate(texts):
        last: dict[str, int] = {}
        before = -1
        for a, b in _candidates(text):
            word, me = text[a:b], len(row)
            form = _form(word)
            digits = min(20, sum(c.isdigit() for c in word))
            left = text[max(0, a - 24):a].split()[-1:] or [""]
            names = (f"f{form}", f"d{digits}", f"l{left[0][-12:].lower()}", f"s{form[:2]}{form[-2:]}{len(form) // 4}")
            features.append([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=4).digest()) >> 32 - _FEATURE_BITS for n in names])
            if before >= 0 and a - end[before] <= 2:
                chain.append((before, me))
            if form in last:
                skip.append((last[form], me))
            before = last[form] = me
            row.append(k)
            start.append(a)
            end.append(b)
    pairs = [np.array(x, dtype=np.int64).reshape(-1, 2) for x in (chain, skip)]
    return _Graph(np.array(row, int), np.array(start, int), np.array(end, int), np.array(features, int).reshape(-1, 4), *pairs)


@dataclass(frozen=True)
class PersonalDataModel:
    """Log potentials of the field: by feature, by neighbours, and by words of equal form."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, g: _Graph, steps: int = 12) -> np.ndarray:
        """Label probabilities of every candidate word, by loopy belief propagation."""
        local = self.unary[g.features].sum(axis=1)
        pairs = np.concatenate([g.chain, g.skip])
        tie = np.concatenate([np.broadcast_to(self.chain, (len(g.chain), *self.chain.shape)),
                              np.broadcast_to(self.skip, (len(g.skip), *self.skip.shape))])
        # Each pair sends a message both ways.
        source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
        tie = np.concatenate([tie, tie.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(pairs)) + len(pairs), np.arange(len(pairs))])
        sent = np.zeros((len(source), local.shape[1]))
        for _ in range(steps if len(pairs) else 0):
            belief = local.copy()
            np.add.at(belief, target, sent)
            out = (belief[source] - sent[back])[:, :, None] + tie
            high = out.max(axis=1, keepdims=True)
            fresh = np.log(np.exp(out - high).sum(axis=1)) + high[:, 0]
            fresh -= fresh.max(axis=1, keepdims=True)
            moved = np.abs(fresh - sent).max()
            sent = 0.5 * (sent + fresh)
            if moved < 1e-3:
                break
        belief = local
        np.add.at(belief, target, sent)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def fit(texts: list[str]) -> PersonalDataModel:
    """Fit the potentials piece by piece, with the patterns' findings as labels."""
    g, n = _graph(texts), _NONE + 1
    label = np.full(len(g.row), _NONE)
    first = np.searchsorted(g.row, np.arange(len(texts) + 1))
    for k, text in enumerate(texts):
        for a, kind, b in find_patterns(text) if first[k] < first[k + 1] else ():
            own = np.arange(first[k], first[k + 1])
            label[own[(g.start[own] < b) & (g.end[own] > a)]] = kind
    unary = np.zeros((1 << _FEATURE_BITS, n))
    truth = np.eye(n)[label]
    seen = 5 + np.bincount(g.features.ravel(), minlength=len(unary))[:, None]
    for _ in range(200 if len(label) else 0):
        z = unary[g.features].sum(axis=1)
        p = np.exp(z - z.max(axis=1, keepdims=True))
        gap = truth - p / p.sum(axis=1, keepdims=True)
        slope = -0.01 * unary
        for k in range(g.features.shape[1]):
            np.add.at(slope, g.features[:, k], gap)
        unary += slope / seen

    def association(pairs: np.ndarray) -> np.ndarray:
        both = np.full((n, n), 0.5)
        np.add.at(both, (label[pairs[:, 0]], label[pairs[:, 1]]), 1)
        both = (both + both.T) / both.sum() / 2
        own = both.sum(axis=0)
        return np.clip(np.log(both / np.outer(own, own)), -2, 2)

    return PersonalDataModel(unary, association(g.chain), association(g.skip))


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> PersonalDataModel:
    """Fit on at most `rows` documents that hold a digit or an at sign, chosen by a hash of doc_id."""
    marked = docs.where(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull())
    ids = marked.select(F.col("doc_id").alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(rows)
    near = F.regexp_extract_all("text", F.lit(r"(?s)(.{0,40}[0-9@].{0,40})"), 1)
    drawn = docs.join(F.broadcast(ids), F.col("doc_id") == F.col("id")).select("doc_id", F.array_join(near, "\n").alias("t"))
    return fit([r.t for r in sorted(drawn.collect()) if r.t])


def _added(texts: list[str], patterns: list[list], model: PersonalDataModel) -> list[list[tuple[int, int, int]]]:
    """Spans that the field labels with confidence and no pattern touches; neighbours of one kind are one span."""
    g, out = _graph(texts), [[] for _ in texts]
    if not len(g.row):
        return out
    p = model.probabilities(g)
    label = np.where(p[:, :_NONE].max(axis=1) >= CONFIDENCE, p[:, :_NONE].argmax(axis=1), _NONE)
    for i in np.flatnonzero(label < _NONE).tolist():
        k, a, b, kind = int(g.row[i]), int(g.start[i]), int(g.end[i]), int(label[i])
        at = np.searchsorted(np.array([s for s, _, _ in patterns[k]], dtype=np.int64), b)
        if any(e > a for _, _, e in patterns[k][max(0, at - 4):at]):
            continue
        if out[k] and out[k][-1][1] == kind and a - out[k][-1][2] <= 2:
            out[k][-1] = (out[k][-1][0], kind, b)
        else:
            out[k].append((a, kind, b))
    return out


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base, spans) for every row of docs (doc_id, text), from whole texts.

    base lists the patterns' findings as kind:start:end in code points, end exclusive, joined by commas in order of start;
    the n_ columns count them.  spans also has what the field adds.  A null text is empty and has no span.  Repeated rows
    are returned again, and extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    marks = np.zeros(256, dtype=bool)
    marks[[*range(0x30, 0x3A), 0x40]] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((batch.num_rows, len(KINDS)), dtype=np.int64)
            base, spans = [""] * batch.num_rows, [""] * batch.num_rows
            for row, data, offsets in text_slices(batch.column(1)):
                rows = np.unique(np.searchsorted(offsets, np.flatnonzero(marks[data]), "right") - 1).tolist()
                texts = [data[offsets[k]:offsets[k + 1]].tobytes().decode() for k in rows]
                patterns = [find_patterns(t) for t in texts]
                for k, own, more in zip(rows, patterns, _added(texts, patterns, shared.value), strict=True):
                    for _, kind, _ in own:
                        counts[row + k, kind] += 1
                    base[row + k], spans[row + k] = _written(own), _written(sorted(own + more))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in counts.T), pa.array(base), pa.array(spans)],
                                             ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    kinds = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {kinds}, base string, spans string")
