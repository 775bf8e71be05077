r"""Formatting reply trees as conversations for training.

Messages that answer one another form trees. Every path from a first message to
one without an answer is a branch. Iterative self-joins follow the replies in steps
of 1, 2, 4, ... messages, so a thread of n messages takes log n joins. Each tree's
best branches by mean score are chosen, and each is formatted as one conversation:

    <turn>role<text>what was said</turn>

In roles and texts, ``<`` and ``\`` get a backslash before them, so a bare ``<``
always belongs to the template, and every text can be read back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.storage import written
from caselens.operators.ordering import LINE_NO, number_rows

LEARNED_ROLE = "assistant"
PART_TURNS = 1000  # longer conversations continue in further rows

TURN = re.compile(r"<turn>((?:[^<\\]+|\\.)*)<text>((?:[^<\\]+|\\.)*)</turn>\n", re.DOTALL)


def escaped(text: str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\\])", r"\\$1")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def reply_steps(messages: DataFrame) -> list[DataFrame]:
    """For steps of 1, 2, 4, ... messages, where they lead from each message that has so many before it.

    Every table has ``id``, ``up`` (null beyond the first message), the number of
    messages and the total score of the way, and the last message met in ``top``.
    A way that is complete is not in later tables. A message whose parent is
    missing starts a tree. Messages in or below a circle of replies are never
    complete.
    """
    known = messages.select(F.col("id").alias("up"))
    first = messages.join(known, messages.parent == known.up, "left").select(
        "id", "up", F.lit(1).cast("long").alias("n"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.col("id").alias("top")
    )
    steps = [written(first, "reply-steps")]
    most = steps[0].count()
    while 2 ** (len(steps) - 1) <= most:
        under_way = steps[-1].where("up IS NOT NULL")
        if under_way.isEmpty():
            break
        onward = reduce(DataFrame.union, [*(s.where("up IS NULL") for s in steps), under_way])
        onward = onward.select(*(F.col(c).alias(f"_{c}") for c in onward.columns))
        further = under_way.join(onward, F.col("up") == F.col("_id")).select(
            "id", F.col("_up").alias("up"), (F.col("n") + F.col("_n")).alias("n"), (F.col("total") + F.col("_total")).alias("total"), F.col("_top").alias("top")
        )
        steps.append(written(further, "reply-steps"))
    return steps


def best_branches(messages: DataFrame, branches: int) -> DataFrame:
    """``id``, ``path`` (the last message's id), ``rank`` and ``place`` (from 0) of the messages in each tree's best branches.

    ``messages`` has distinct ``id``, ``parent`` and ``score``; null scores count
    as 0. Branches of one tree rank by mean score, equal ones by id.
    """
    steps = reply_steps(messages)
    answered = steps[0].where("up IS NOT NULL").select(F.col("up").alias("id")).distinct()
    ends = reduce(DataFrame.union, [s.where("up IS NULL") for s in steps]).join(answered, "id", "left_anti")
    rank = F.row_number().over(Window.partitionBy("top").orderBy(F.desc(F.col("total") / F.col("n")), "id"))
    chosen = ends.withColumn("rank", rank).where(F.col("rank") <= branches)
    found = written(chosen.select("id", F.col("id").alias("path"), "rank", (F.col("n") - 1).alias("place")), "reply-paths")
    for k, ways in reversed(list(enumerate(steps))):
        # Each message found so far leads to the one 2^k before it.
        onward = ways.where("up IS NOT NULL").select("id", "up")
        earlier = found.where(F.col("place") >= 2**k).join(onward, "id").select(F.col("up").alias("id"), "path", "rank", F.col("place") - 2**k)
        found = found.union(written(earlier.toDF(*found.columns), "reply-paths"))
    return found


def format_conversations(messages: DataFrame, branches: int = 1, learned: str = LEARNED_ROLE) -> DataFrame:
    """The best ``branches`` of every reply tree, each formatted as one conversation.

    ``messages`` has ``id`` (distinct, not null), ``parent`` (the id it answers,
    or null), ``role``, ``text`` and ``score``; other columns are ignored. Null
    roles and texts are empty. Returns path (the last message's id), rank, part,
    text and loss: the (start, stop) in characters of all that is to be learned,
    which is what ``learned`` says. Conversations of more than ``PART_TURNS``
    turns continue in further parts, so no row grows without bound.
    """
    said = messages.select("id", F.concat(F.lit("<turn>"), escaped("role"), F.lit("<text>")).alias("head"), escaped("text").alias("body"),
                           F.coalesce(F.col("role") == learned, F.lit(False)).alias("learned"))
    placed = best_branches(messages, branches).join(said, "id").withColumn("part", F.floor(F.col("place") / PART_TURNS))
    turn = F.concat("head", "body", F.lit("</turn>\n"))
    before = Window.partitionBy("path", "rank", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(turn)).over(before), F.lit(0)) + F.length("head")
    turns = placed.select("path", "rank", "part", "place", turn.alias("turn"), "learned", start.alias("start"), (start + F.length("body")).alias("stop"))
    span = F.when(F.col("learned"), F.struct("start", "stop"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "turn"))), lambda t: t["turn"]), "")
    return turns.groupBy("path", "rank", "part").agg(joined.alias("text"), F.sort_array(F.collect_list(span)).alias("loss"))


def threads(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as messages that each answer the one before in their conversation.

    Rows go by turn, those without one last; equal turns go by role and text. The
    id is (conv_id, place), so a null conv_id is a conversation like any other.
    """
    rows = conversations.select(F.struct("conv_id").alias("thread"), "turn", "role", "text")
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.xxhash64("text")]
    numbered = number_rows(rows, order, ["thread"], "long")

    def key(place: Column) -> Column:
        return F.struct(F.col("thread.conv_id").alias("conv_id"), place.alias("place"))

    parent = F.when(F.col(LINE_NO) > 1, key(F.col(LINE_NO) - 1))
    return numbered.select(key(F.col(LINE_NO)).alias("id"), parent.alias("parent"), "role", "text", F.lit(None).cast("double").alias("score"))


def turns_of(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation, as they were before."""
    return [(unescape(role), unescape(said)) for role, said in TURN.findall(text)]


class Digest:
    """What a formatted conversation says, summed up part by part."""

    def __init__(self):
        self.turns = self.learned = self.size = 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: list[dict]) -> None:
        for role, said in turns_of(text):
            self.turns += 1
            self.said.update(f"{role}\n{said}\n".encode())
        for span in loss:
            learned = unescape(text[span["start"] : span["stop"]])
            self.learned += len(learned)
            self.loss.update(learned.encode())
        self.size += len(text)

    def row(self) -> tuple:
        return self.turns, self.said.hexdigest(), self.learned, self.loss.hexdigest(), self.size


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their formatted text, to compare them with their source.

    For each path and rank: the number of turns, the SHA-256 of every turn's role
    and text (a line feed after each), characters and SHA-256 of all text under
    the loss mask, and the length of the formatted text. Parts are read one after
    another, so a long conversation is never in memory as a whole.
    """
    names = ["path", "rank", *(c.split()[0] for c in DIGESTS.split(", "))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip((*key, *digest.row()), kinds)], names=names)

        kinds = None
        for batch in batches:
            kinds = [batch.schema.field("path").type, pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for row in batch.to_pylist():
                if (row["path"], row["rank"]) != key:
                    if key is not None:
                        yield result()
                    key, digest = (row["path"], row["rank"]), Digest()
                digest.add(row["text"], row["loss"])
        if key is not None:
            yield result()

    schema = f"path {formatted.schema['path'].dataType.simpleString()}, rank int, {DIGESTS}"
    return formatted.repartition("path", "rank").sortWithinPartitions("path", "rank", "part").mapInArrow(read, schema)
