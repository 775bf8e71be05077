"""Removing long passages that occur more than once in a corpus.

A byte is removed if a string of 200 bytes that covers it also starts anywhere else.
Two steps keep the suffixes to sort few, without missing one:

* Every window of 200 bytes is filed under its anchor, the 50-byte string in it with
  the smallest hash. Equal windows have equal anchors, and neighbouring windows
  mostly share one, so a text becomes a short list of spans. Spans that occur twice
  as a whole are repeats. Spans whose anchor occurs only once hold none.
* The others, mostly where a repeated passage begins or ends, are cut from their
  texts, and the suffixes at all their windows are sorted: by multikey quicksort to
  a shallow depth, then the groups that still agree by blind tries, which skip what
  a group has in common and branch at the first difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from caselens.llm.arrays import RangeHashes, blocks, text_bytes, whole_runs
from caselens.llm.storage import documents, written

REPEAT = 200  # bytes
ANCHOR = 50
SHALLOW = 32
CROWD = 5_000  # an anchor with more different spans is dealt to several tasks
SPANS = "row_id long, first int, windows int, ahead int, anchor long, span long"
SUFFIXES = "anchor long, bucket int, row_id long, first int, single boolean, ahead int, starts array<int>, piece binary"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, RangeHashes]:
    """Start of every window within a text, the place of its anchor, and the hashes of the bytes."""
    hashes = RangeHashes(data)
    places = np.arange(max(0, len(data) - ANCHOR + 1))
    bits = np.uint64(max(1, len(data).bit_length()))
    # The place in the low bits makes the first of equal anchors the smallest.
    lowest = hashes(places, places + ANCHOR) >> bits << bits | places.astype(np.uint64)
    width, reach = REPEAT - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        reach += step
    last = np.repeat(offsets[1:], np.diff(offsets))[: len(lowest)] - REPEAT
    starts = np.flatnonzero(np.arange(len(lowest)) <= last)
    return starts, (lowest[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), hashes


def text_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of each text: runs of windows with one anchor."""
    for batch in blocks(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, anchors, hashes = windows(data, offsets)
        if not len(starts):
            continue
        begins = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)))
        first, last, anchor = starts[begins], starts[np.append(begins[1:], len(starts)) - 1], anchors[begins]
        row = np.searchsorted(offsets, first, side="right") - 1
        ahead = anchor - first
        span = hashes(first, last + REPEAT) ^ (ahead.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        ids = batch.column("row_id").to_numpy()
        columns = [ids[row], *(c.astype(np.int32) for c in (first - offsets[row], last - first + 1, ahead))]
        columns += [hashes(anchor, anchor + ANCHOR).view(np.int64), span.view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row_id", "first", "windows", "ahead", "anchor", "span"])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted spans from their texts; those of a crowded anchor go where equal windows meet."""
    for batch in blocks(batches):
        out = []
        for row_id, text, wanted in zip(*(batch.column(c) for c in ("row_id", "text", "wanted"))):
            data, row_id = text.as_py().encode(), row_id.as_py()
            for want in wanted.as_py():
                piece = data[want["first"] : want["first"] + want["windows"] + REPEAT - 1]
                starts = np.arange(want["windows"], dtype=np.int32)
                buckets = np.zeros(len(starts), dtype=np.int64)
                if want["buckets"] > 1:
                    own = RangeHashes(np.frombuffer(piece, dtype=np.uint8))(starts, starts + REPEAT)
                    buckets = (own % np.uint64(want["buckets"])).astype(np.int64)
                for bucket in np.unique(buckets).tolist():
                    kept = starts[buckets == bucket]
                    out.append((want["anchor"], bucket, row_id, want["first"], want["n"] == 1, want["ahead"], kept, piece))
        if out:
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.int32(), pa.list_(pa.int32()), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SUFFIXES.split(", ")])


def split_groups(group: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and word; also the number of each finer group."""
    order = np.lexsort((word, group))
    new = np.append(False, (np.diff(group[order]) != 0) | (word[order][1:] != word[order][:-1]))
    return order, np.cumsum(new)


def repeated_suffixes(data: np.ndarray, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which suffixes agree with another one of their group in the first ``REPEAT`` bytes.

    ``data`` goes on for eight bytes after the last suffix's window.
    """
    words = np.zeros(len(data) - 7, dtype=np.uint64)
    for i in range(8):
        words |= data[i : len(words) + i].astype(np.uint64) << np.uint64(56 - 8 * i)
    members = np.arange(len(suffixes))

    def tied(members: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        many = np.bincount(group)[group] > 1
        return members[many], np.unique(group[many], return_inverse=True)[1]

    # Shallow: multikey quicksort, eight bytes at a time, of all that is still tied.
    for depth in range(0, SHALLOW, 8):
        order, group = split_groups(group, words[suffixes[members] + depth])
        members, group = tied(members[order], group)
    # Deep: each group is a trie node that goes on to where its members first differ.
    for depth in range(SHALLOW, REPEAT, 8):
        if not len(members):
            break
        word = words[suffixes[members] + depth]
        leader = np.append(0, np.flatnonzero(np.diff(group)) + 1)
        branches = np.zeros(len(leader), dtype=bool)
        branches[group[word != word[leader][group]]] = True
        if branches.any():
            order, group = split_groups(group, np.where(branches[group], word, np.uint64(0)))
            members, group = tied(members[order], group)
    out = np.zeros(len(suffixes), dtype=bool)
    out[members] = True
    return out


def sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of bytes (row_id, low, high) covered by repeated windows of spans that occur once."""
    for table in whole_runs(batches, ["anchor", "bucket"], rows=10_000):
        anchor, bucket, row_id, first, ahead = (table.column(c).to_numpy() for c in ("anchor", "bucket", "row_id", "first", "ahead"))
        pieces, starts = table.column("piece").combine_chunks(), table.column("starts").combine_chunks()
        sizes = np.diff(np.frombuffer(pieces.buffers()[1], dtype=np.int32)[pieces.offset : pieces.offset + len(pieces) + 1])
        begin = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(p.as_py() for p in pieces) + bytes(8), dtype=np.uint8)
        owner = np.repeat(np.arange(len(pieces)), np.diff(starts.offsets.to_numpy()))
        start = starts.flatten().to_numpy().astype(np.int64)
        # Equal windows have their anchor at the same distance.
        new = np.append(False, (anchor[1:] != anchor[:-1]) | (bucket[1:] != bucket[:-1]))
        group = np.unique(np.cumsum(new)[owner] * REPEAT + ahead[owner] - start + REPEAT * REPEAT, return_inverse=True)[1]
        found = repeated_suffixes(data, begin[owner] + start, group)
        found &= table.column("single").to_numpy()[owner]
        owner, start = owner[found], start[found]
        if len(owner):
            begins = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(start) != 1)))
            low = first[owner[begins]] + start[begins]
            high = first[owner[begins]] + start[np.append(begins[1:], len(start)) - 1] + REPEAT
            columns = [row_id[owner[begins]], low, high]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row_id", "low", "high"])


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Ranges (row_id, low, high) of bytes that repeats cover, from rows with row_id and text."""
    spans = written(texts.mapInArrow(text_spans, SPANS), "text-spans")
    # Most anchors occur once; only the spans of the others go on.
    repeated = spans.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    spans = written(spans.join(repeated, "anchor", "left_semi"), "repeated-spans")
    place = F.struct("row_id", "first", "windows", "ahead")
    kinds = spans.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    whole = spans.join(kinds.where("n > 1").select("anchor", "span"), ["anchor", "span"], "left_semi")
    low = F.col("first").cast("long")
    whole = whole.select("row_id", low.alias("low"), (low + F.col("windows") + REPEAT - 1).alias("high"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(mixed, "anchor").select("anchor", "n", F.ceil(F.col("kinds") / CROWD).alias("buckets"), "place.*")
    wanted = wanted.groupBy("row_id").agg(F.collect_list(F.struct("anchor", "n", "buckets", "first", "windows", "ahead")).alias("wanted"))
    cut = texts.join(wanted, "row_id").select("row_id", "text", "wanted").mapInArrow(cut_spans, SUFFIXES)
    cut = cut.repartition("anchor", "bucket").sortWithinPartitions("anchor", "bucket")
    return whole.union(cut.mapInArrow(sorted_spans, "row_id long, low long, high long"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``removed``, its ranges of repeated bytes, and ``kept``, the bytes left.

    Ranges are maximal and in order. Null texts count as empty; texts of fewer
    than 200 bytes lose nothing. Repeated rows repeat each other and lose all.
    Columns named removed or kept are replaced. ``docs`` must come straight from
    stored files, whose rows keep their order from one reading to the next.
    """
    docs = docs.drop("removed", "kept").withColumn("_row", F.monotonically_increasing_id())
    texts = docs.select(F.col("_row").alias("row_id"), "text")
    ranges = repeated_ranges(texts).groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("_ranges"))
    joined = docs.join(ranges, F.col("_row") == F.col("row_id"), "left").drop("_row", "row_id")
    names = [c for c in joined.columns if c != "_ranges"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            removed, kept = [], []
            for text, found in zip(batch.column("text"), batch.column("_ranges")):
                data, runs = (text.as_py() or "").encode(), []
                for r in found.as_py() or []:
                    if runs and r["low"] <= runs[-1]["high"]:
                        runs[-1]["high"] = max(runs[-1]["high"], r["high"])
                    else:
                        runs.append(r)
                ends = [0, *(r["high"] for r in runs)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends, [*(r["low"] for r in runs), len(data)])))
                removed.append(runs)
            range_type = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
            columns = [*(batch.column(c) for c in names), pa.array(removed, range_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "removed", "kept"])

    range_ = StructType([StructField("low", LongType()), StructField("high", LongType())])
    schema = [*(joined.schema[c] for c in names), StructField("removed", ArrayType(range_)), StructField("kept", BinaryType())]
    return joined.mapInArrow(remove, StructType(schema))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    cleaned = without_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
