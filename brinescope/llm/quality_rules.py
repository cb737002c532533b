"""Quality rules for texts, and removal of lines that repeat across the documents of a host."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinescope.llm.components import checkpointed
from brinescope.session import new_output_dir
from brinescope.sources.sinks import persist_stage

_BLANK = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
#: Different texts of one host that a line may stand in.
LINE_LIMIT = 50
#: Least share of a document's characters that must be left without frequent lines.
LEAST_LEFT = 0.5


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _repeat_words(words: Column) -> Column:
    """Words that stand in a window of three words which the text has twice or more.

    Windows are hashed and sorted with their places, so equal ones become neighbours.  Texts in which all windows differ
    are not sorted.
    """
    size = F.size(words)
    windows = F.when(size >= 3, F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))

    def places(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(placed, lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda x, k: F.coalesce(x.h == F.get(s, k - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(s, k + 1).h, F.lit(False))),
            lambda x: F.array(x.i, x.i + 1, x.i + 2))))))

    return F.coalesce(_with(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), places(h))), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _word_measures(text: Column) -> Column:
    return _with(_words(text), lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeat_words(w).alias("repeat")))


def text_measures(docs: DataFrame, *others: str) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) and `others` of every row of docs.

    A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(_BLANK)) != "")
    extra = _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    out = docs.select("doc_id", *others, _word_measures(text).alias("w"), extra.alias("lines"),
                      (F.octet_length(text) - F.octet_length(_without(text, _SYMBOLS))).alias("symbols"))
    measures = {"n_words": "w.n", "word_chars": "w.chars", "n_symbols": "symbols", "n_dup_lines": "lines", "n_repeat_words": "w.repeat"}
    return out.select("doc_id", *[F.col(c).cast("long").alias(name) for name, c in measures.items()], *others)


def _line_key(line: Column) -> Column:
    return F.trim(F.lower(line), F.lit(_BLANK))


def frequent_lines(docs: DataFrame, limit: int) -> DataFrame:
    """(doc_id, copy, often) of the rows of docs (doc_id, host, text, copy) with lines that over `limit` texts of their host have.

    often has the hashes of these lines with their host.  Lines are compared in lower case and without white space around
    them.  Copies of a whole text, which have the same `copy`, count once, so a copied document does not make its own lines
    frequent.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), _line_key), lambda x: x != "")
    hashed = F.array_distinct(F.transform(lines, lambda x: F.xxhash64("host", x)))
    rows = checkpointed(docs.select("doc_id", "copy", F.explode(hashed).alias("line")))
    texts = rows.groupBy("line", "copy").agg(F.lit(1).alias("one")).groupBy("line").agg(F.count("*").alias("n"))
    spark = docs.sparkSession
    # A written table has a known size, so the planner sends it to the tasks if it is small and shuffles otherwise.
    often = persist_stage(spark, texts.where(F.col("n") > limit).select("line"), new_output_dir(spark, "frequent-lines"))
    return rows.join(often, "line").groupBy("doc_id", "copy").agg(F.collect_set("line").alias("often"))


def without_frequent_lines(docs: DataFrame, host: str = "source", limit: int = LINE_LIMIT) -> DataFrame:
    """(doc_id, text, cut) of every row of docs; cut is null for a text without frequent lines.

    Otherwise cut.text is the text without them and cut.chars their length.
    """
    hosted = docs.select("doc_id", F.col(host).alias("host"), "text", F.xxhash64("text").alias("copy"))
    often = frequent_lines(hosted, limit).select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "often")
    # The table of lines is the smaller side by far; hashing it saves sorting the texts.
    joined = hosted.join(often.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
    parts = F.transform(F.split("text", "\n"), lambda line: _with(_line_key(line), lambda x: F.struct(
        line.alias("line"), F.length(x).alias("chars"), ((x != "") & F.array_contains("often", F.xxhash64("host", x))).alias("often"))))
    cut = _with(parts, lambda p: F.struct(
        F.array_join(F.transform(F.filter(p, lambda x: ~x.often), lambda x: x.line), "\n").alias("text"),
        F.aggregate(F.filter(p, lambda x: x.often), F.lit(0).cast("long"), lambda n, x: n + x.chars).alias("chars")))
    return joined.select("doc_id", "text", F.when(F.col("often").isNotNull(), cut).alias("cut"))


def _fails(n: Column, repeat: Column) -> Column:
    return (n < 50) | (100 * repeat > 50 * n)


def judge_quality(docs: DataFrame, host: str = "source", limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT) -> DataFrame:
    """Measures, verdict and cleaned text for every row of docs (doc_id, text and the column named by `host`).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, frequent_chars and
    cleaned.  `cleaned` is the text without the lines that over `limit` texts of its host share, and frequent_chars is the
    length of these lines.  A text fails the base rules with under 50 words, or when over half of its words stand in
    repeated three-word windows.  base_failed and the measures are those of the whole text.  A text is `kept` when both it and
    the cleaned text pass the base rules, and the latter has at least `least_left` of the characters.  A null text is empty and fails; a null host
    is a host of its own.
    """
    cleaned = without_frequent_lines(docs, host, limit).select("doc_id", "text", "cut", F.when(
        F.col("cut").isNotNull(), _word_measures(F.col("cut.text"))).alias("left"))
    measured = text_measures(cleaned, "text", "cut", "left")
    n, chars, repeat = (F.coalesce(f"left.{a}", b) for a, b in (("n", "n_words"), ("chars", "word_chars"), ("repeat", "n_repeat_words")))
    # A text has about one space for each word.
    enough = chars + n >= least_left * (F.col("word_chars") + F.col("n_words"))
    failed = _fails(F.col("n_words"), F.col("n_repeat_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & ~_fails(n, repeat) & enough).alias("kept"),
                           F.coalesce("cut.chars", F.lit(0).cast("long")).alias("frequent_chars"),
                           F.coalesce("cut.text", "text").alias("cleaned"))
