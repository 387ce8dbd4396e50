"""Chat formatting from reply trees.

Messages name the message they answer.  Iterative self-joins, each doubling
the distance covered, find the ancestors of every leaf, so a tree of depth d
takes about log2(d) joins.  Each path from root to leaf is a branch; branches
are ranked by score within their tree and the chosen ones become one
conversation each.

The format marks each turn with control strings.  The same strings inside a
role or text are escaped with a backslash, so a reader always gets back what
was said.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.text import keep

START, END = "<|im_start|>", "<|im_end|>"
ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]], learn_from: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One conversation as text, and the loss mask: start and end (in code
    points) of the text of every turn whose role is ``learn_from``."""
    parts, at, mask = [], 0, []
    for role, text in turns:
        head, body = f"{START}{escape(role).replace(chr(10), chr(92) + chr(10))}\n", escape(text)
        if role == learn_from:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were said."""
    turns, at = [], 0
    while at < len(formatted):
        end = formatted.index(END, at)
        head = re.compile(r"(?:[^\\\n]|\\.)*", re.S).match(formatted, at + len(START)).end()
        turns.append((unescape(formatted[at + len(START):head]), unescape(formatted[head + 1:end])))
        at = end + len(END) + 1
    return turns


def branches(messages: DataFrame) -> DataFrame:
    """Rows (``leaf``, ``id``, ``up``) for every message on the way from each
    leaf to its root, ``up`` being its distance from the leaf.

    ``messages`` has ``id`` and ``parent``.  A message whose parent is missing
    is a root.  Replies that answer each other in a circle lead to no root, so
    they and what hangs off them are left out.
    """
    links = messages.select("id", "parent")
    present = links.select(F.col("id").alias("parent"))
    jumps = [keep(links.join(present, "parent", "left_semi").select("id", "parent"), "reply-links")]
    n = links.count()
    # Each table leads twice as far up as the one before; past n steps only circles are left.
    while not jumps[-1].isEmpty() and 2 ** (len(jumps) - 1) <= n:
        last = jumps[-1]
        jumps.append(keep(last.select("id", F.col("parent").alias("middle")).join(
            last.select(F.col("id").alias("middle"), "parent"), "middle").select("id", "parent"), "reply-links"))
    leaves = links.select("id").join(jumps[0].select(F.col("parent").alias("id")), "id", "left_anti").join(
        jumps[-1].select("id"), "id", "left_anti")
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).cast("bigint").alias("up"))
    for k, jump in enumerate(jumps[:-1]):
        higher = paths.join(jump, "id").select("leaf", F.col("parent").alias("id"), (F.col("up") + 2**k).alias("up"))
        paths = keep(paths.unionByName(higher), "reply-paths")
    return paths


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The branches of every reply tree, each as one formatted conversation.

    ``messages`` has ``tree``, ``id`` (unique), ``parent``, ``role``, ``text``
    and ``score``; null roles, texts and scores count as empty and 0.  Returns
    ``tree``, ``leaf``, ``rank`` (by mean score along the path, ties by leaf),
    ``formatted`` and ``loss_mask``; with ``best``, only that many branches
    per tree.  No messages give no rows.
    """
    said = messages.select(
        "tree", "id", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    paths = branches(said)
    scored = paths.join(said.select("id", "tree", "score"), "id").groupBy("leaf").agg(
        F.first("tree").alias("tree"), F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = scored.withColumn("rank", F.row_number().over(order))
    if best is not None:
        chosen = chosen.where(F.col("rank") <= best)
    turns = F.transform(F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))),
                        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    told = paths.join(said.select("id", "role", "text"), "id").groupBy("leaf").agg(turns.alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            masks = [[{"start": a, "end": b} for a, b in mask] for _, mask in made]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("leaf"), batch.column("rank"), pa.array([t for t, _ in made], pa.string()),
                 pa.array(masks, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["tree", "leaf", "rank", "formatted", "loss_mask"])

    kinds = {f.name: f.dataType.simpleString() for f in said.schema}
    return chosen.select("tree", "leaf", "rank").join(told, "leaf").mapInArrow(
        write, f"tree {kinds['tree']}, leaf {kinds['id']}, rank int, formatted string, "
               "loss_mask array<struct<start: bigint, end: bigint>>")


def thread_turns(conversations: DataFrame) -> DataFrame:
    """Rows of plain conversations (``conv_id``, ``turn``, ``role``, ``text``)
    as messages in which each turn answers the one before.

    Turns with the same number are ordered by role and text; rows with a null
    ``conv_id`` form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = conversations.select("conv_id", "turn", "role", "text").withColumn("place", F.row_number().over(order))
    key = lambda at: F.struct("conv_id", at.alias("place"))
    return place.select(
        F.col("conv_id").alias("tree"), key(F.col("place")).alias("id"),
        F.when(F.col("place") > 1, key(F.col("place") - 1)).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
