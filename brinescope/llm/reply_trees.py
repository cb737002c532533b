"""Conversations from reply trees: each path from the first message to a last reply becomes one formatted text.

The template closes every turn with a mark and opens it with a header that names the role.  Marks and headers inside
messages are escaped, so a message cannot pretend to be another turn, and the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brinescope.llm.components import checkpointed

HEADER, NAME_END, CLOSE = "### ", ": ", "</turn>\n"
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### (.*?): (.*?)</turn>\n", re.S)


def escape(text: str) -> str:
    """Text in which no header or closing mark can stand; `unescape` gives the original back."""
    return text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>").replace("### ", "##\\# ")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans (code points, end exclusive) of what the role `learn` says."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = HEADER + escape(role).replace(NAME_END, ":\\ ") + NAME_END, escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(out), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def learned_text(text: str, spans: list[tuple[int, int]]) -> str:
    """What a model learns to say from a formatted conversation, unescaped and with nothing in between."""
    return "".join(unescape(text[a:b]) for a, b in spans)


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up) for every message `node` on the way from a leaf up to its root; up counts steps from the leaf.

    messages has distinct (tree, node) and parent.  Jumps to the parent are joined with themselves, so each round doubles
    how far they reach, and the number of rounds grows with the logarithm of the deepest tree.  A message without a parent
    row is a root.  Messages whose parents go round in a circle have no root and are left out, with all replies to them.
    """
    nodes = messages.select("tree", "node")
    known = messages.join(nodes.withColumnRenamed("node", "parent"), ["tree", "parent"], "left_semi")
    jumps = [checkpointed(known.select("tree", "node", F.col("parent").alias("above")))]
    count = jumps[0].count()
    while count:
        next_jump = jumps[-1].withColumnRenamed("above", "mid").join(
            jumps[-1].select("tree", F.col("node").alias("mid"), "above"), ["tree", "mid"]).select("tree", "node", "above")
        next_jump = checkpointed(next_jump)
        before, count = count, next_jump.count()
        if count == before:  # only circles are left
            nodes = nodes.join(next_jump, ["tree", "node"], "left_anti")
            break
        jumps.append(next_jump)
    leaves = nodes.join(messages.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    for k, jump in enumerate(jumps):
        # Every distance is one sum of powers of two, so no message is reached twice.
        further = paths.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("up") + 2 ** k).alias("up"))
        paths = checkpointed(paths.union(further))  # else each round would double the plan
    return paths


def format_reply_trees(messages: DataFrame, branches: int | None = None, learn: str = "assistant") -> DataFrame:
    """(tree, leaf, rank, text, loss_spans) for the best `branches` paths of every tree, or for all of them.

    messages has tree, node and parent (whole numbers), role, text and score.  A branch is ranked by the sum of its scores,
    the best first, and then by its leaf.  A null role or text is empty and a null score is 0.  Rows without tree or node
    are left out; of rows that repeat both, the one with the smallest content counts.  No rows give no conversation.
    """
    content = F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    rows = messages.where("tree is not null and node is not null").groupBy("tree", "node").agg(F.min(content).alias("m"))
    rows = rows.select("tree", "node", "m.*")
    paths = root_to_leaf_paths(rows.select("tree", "node", "parent"))
    scored = paths.join(rows.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.sum("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    ranked = scored.select("tree", "leaf", F.row_number().over(order).alias("rank"))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    turns = paths.join(ranked, ["tree", "leaf"]).join(rows.select("tree", "node", "role", "text"), ["tree", "node"])
    talks = turns.groupBy("tree", "leaf", "rank").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns], learn) for turns in batch.column(3).to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in made],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([t for t, _ in made], pa.string()), spans],
                                             ["tree", "leaf", "rank", "text", "loss_spans"])

    return talks.mapInArrow(write, "tree long, leaf long, rank int, text string, loss_spans array<struct<start: long, end: long>>")
