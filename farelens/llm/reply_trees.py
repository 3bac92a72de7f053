"""Chat training texts from trees of replies.

Every message but a tree's first answers another. A conversation is a path from the
root to a message that nobody answered. Self-joins double the length of the known jumps
towards the root, so a path of any length needs few joins. Paths are ranked by the mean
score of their messages, and each chosen one is formatted as one text.

The template puts each turn between control strings. In roles and texts a backslash is
doubled and one is put inside each ``<|``, so no text can pass for a control string, and
reading back gives exactly what went in. The loss mask covers the texts of the assistant.

A null role or text counts as empty. A message whose parent is missing begins a tree. Messages
that only lead into a circle belong to no path. ``message_id`` is unique within a tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.storage import materialise

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the spans that training learns from, in code points."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role)}".replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == LEARNT_ROLE:
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def as_trees(turns: DataFrame) -> DataFrame:
    """Conversations of ``conv_id, turn, role, text`` as trees without branches.

    Rows follow each other by turn, then role and text; null turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree_id"),
        F.row_number().over(order).cast("long").alias("message_id"),
        F.lit(1.0).alias("score"), "role", "text",
    ).withColumn("parent_id", F.col("message_id") - 1)


def conversation_paths(messages: DataFrame) -> DataFrame:
    """``tree_id, leaf_id, message_id, depth``: each path's messages, the leaf at depth 0."""
    nodes = messages.select("tree_id", "message_id", "parent_id")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = [materialise(nodes.join(parents, ["tree_id", "parent_id"]).withColumnRenamed("parent_id", "up"), "jumps")]
    longest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while not jumps[-1].isEmpty() and 2 ** (len(jumps) - 1) <= longest:
        last = jumps[-1]
        onwards = last.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("further"))
        jumps.append(materialise(
            last.join(onwards, ["tree_id", "up"]).select("tree_id", "message_id", F.col("further").alias("up")), "jumps"
        ))
    leaves = nodes.join(
        jumps[0].select("tree_id", F.col("up").alias("message_id")), ["tree_id", "message_id"], "left_anti"
    )
    # What still has an ancestor further up than its tree has messages runs in a circle.
    leaves = leaves.join(jumps[-1], ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("depth"))
    for power in reversed(range(len(jumps) - 1)):
        ends = paths.join(jumps[power], ["tree_id", "message_id"], "left")
        both = F.array(
            F.struct("message_id", "depth"),
            F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message_id"), (F.col("depth") + 2**power).alias("depth"))),
        )
        paths = ends.select("tree_id", "leaf_id", F.explode(both).alias("at")).where("at is not null").select(
            "tree_id", "leaf_id", "at.message_id", "at.depth"
        )
    return paths


def format_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree_id, leaf_id, branch, score, conversation, loss_spans`` of each tree's best paths.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. ``branches`` is how
    many paths a tree keeps, all by default; ties go to the smaller leaf id.
    """
    known = messages.where("tree_id is not null and message_id is not null")
    said = known.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = conversation_paths(known).join(said, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(
        F.avg("score").alias("score"), F.sort_array(F.collect_list(F.struct(-F.col("depth"), "role", "text"))).alias("turns")
    )
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    ranked = paths.withColumn("branch", F.row_number().over(order))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(4).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in made]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([t for t, _ in made], pa.string()), pa.array(spans, spans_type)],
                names=["tree_id", "leaf_id", "branch", "score", "conversation", "loss_spans"],
            )

    turns = ranked.select("tree_id", "leaf_id", "branch", "score", "turns").withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    )
    return turns.mapInArrow(
        run, "tree_id long, leaf_id long, branch int, score double, conversation string, "
        "loss_spans array<struct<start: int, end: int>>"
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold: tree_id, leaf_id, turns, learnt text, and length in code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column(2).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
            learnt = [
                "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                for text, spans in zip(texts, batch.column(3).to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(turns, turns_type), pa.array(learnt, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["tree_id", "leaf_id", "turns", "learnt", "chars"],
            )

    return formatted.select("tree_id", "leaf_id", "conversation", "loss_spans").mapInArrow(
        run, "tree_id long, leaf_id long, turns array<struct<role: string, text: string>>, learnt string, chars long"
    )


def digest(read: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text that training learns from."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
