"""Finding benchmark items inside training texts, copied or edited.

Each test item is cut into word n-grams, its seeds. The least score bounds the edits
of a passage, and with them the seeds that they can break: every passage that counts
keeps a known number of them, close to one another. One pass over the corpus counts
how often each seed occurs there, and as many of the commonest are left out as
passages can spare. A second pass finds the places with enough of the others, where
a Smith-Waterman alignment with the item's words gives the score: the share of the
item that the passage reproduces, edits counted against it.

The test items are a stated set of queries against all texts: they are taken in
blocks of bounded size, so neither their number nor the corpus is limited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.arrays import LOWER, RangeHashes, blocks, scramble, text_bytes, word_spans
from caselens.llm.storage import documents, written
from caselens.sources.tables import read_table

SEED_WORDS = (3, 2, 1)  # the longest n-grams that edits cannot all break are an item's seeds
LEAST_WORDS = 3  # shorter items match nothing
LEAST_SCORE = 0.6
BLOCK_ITEMS = 20_000  # items handled in one pass over the texts
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
FINDS = "item long, score double, first_word long, last_word long"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, A-Z lower-cased and bare of punctuation at its end, and its row."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    for _ in range(2):
        ends = ends - ((ends - starts > 1) & np.isin(data[ends - 1], np.frombuffer(b".,;:!?\"')", dtype=np.uint8)))
    return RangeHashes(data)(starts, ends), rows


def ngram_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of n words of one row, and the index of its first word."""
    size = max(0, len(words) - n + 1)
    hashed = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        hashed = scramble(hashed * np.uint64(31) + words[i : i + size])
    whole = np.flatnonzero(rows[:size] == rows[n - 1 : n - 1 + size])
    return hashed[whole], whole


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: score, and the passage's first and last word in it."""
    places = np.arange(len(passage) + 1)
    above, above_from = np.zeros(len(places)), places.copy()
    best = (0.0, 0, -1)
    for word in item:
        score, origin = np.zeros(len(places)), places.copy()
        diagonal = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        gap = above[1:] + GAP
        score[1:] = np.maximum(diagonal, gap)
        origin[1:] = np.where(diagonal >= gap, above_from[:-1], above_from[1:])
        # A gap along the row: the best earlier cell, less one penalty for each step.
        level = score - GAP * places
        reach = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == reach, places, 0))
        score, origin = reach + GAP * places, origin[source]
        empty = score <= 0
        score[empty], origin[empty] = 0.0, places[empty]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (float(score[end]), int(origin[end]), end - 1)
        above, above_from = score, origin
    return best


class Items:
    """A block of test items: their words, and their seeds by hash."""

    def __init__(self, rows: list, least: float):
        self.ids = [r.item_id for r in rows]
        hashes, owner = word_hashes(pa.array([r.text for r in rows], pa.string()))
        self.words = np.split(hashes, np.searchsorted(owner, np.arange(1, len(rows))))
        length = np.bincount(owner, minlength=len(rows))
        # An inserted word or one missing at an end costs 1, a changed or dropped one 2.
        self.most_cost = np.floor(length * (1 - least) + 1e-9).astype(np.int64)
        size, self.needed = np.zeros(len(rows), dtype=np.int64), np.ones(len(rows), dtype=np.int64)
        for n in SEED_WORDS:
            # For each 1 of cost, edits break at most n - 1 of the n-grams, or one word.
            left = length - n + 1 - max(1, n - 1) * self.most_cost
            new = (size == 0) & (left > 0) & (length >= LEAST_WORDS)
            size[new], self.needed[new] = n, left[new]
        self.sizes = [n for n in SEED_WORDS if (size == n).any()]
        parts = [(*ngram_hashes(hashes, owner, n), n) for n in self.sizes]
        grams, first = (np.concatenate([np.empty(0, dtype=kind), *(p[i][size[owner[p[1]]] == p[2]] for p in parts)]) for i, kind in enumerate((np.uint64, np.int64)))
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner = grams[order], owner[first[order]]
        self.place = (first - np.searchsorted(owner, owner[first]))[order]

    def leave_out_commonest(self, seen: dict[int, int]) -> None:
        """Drop the commonest seeds of each item, half as many as a passage surely keeps."""
        counts = np.array([seen.get(g, 0) for g in self.grams.view(np.int64).tolist()], dtype=np.int64)
        order = np.lexsort((-counts, self.owner))
        rank = np.arange(len(order)) - np.searchsorted(self.owner[order], self.owner[order])
        spare = self.needed // 2
        kept = np.sort(order[rank >= spare[self.owner[order]]])
        self.grams, self.owner, self.place = self.grams[kept], self.owner[kept], self.place[kept]
        self.needed = self.needed - spare

    def seeds_of(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of texts that are seeds, and the index of their first word."""
        found = [(np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64))]
        for n in self.sizes if len(self.grams) else ():
            grams, first = ngram_hashes(words, rows, n)
            hit = self.grams[np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)] == grams
            found.append((grams[hit], first[hit]))
        grams, first = (np.concatenate(c) for c in zip(*found))
        return grams, first

    def finds(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and the item's supposed start, in order, where enough of its seeds lie close together."""
        grams, first = self.seeds_of(words, rows)
        low = np.searchsorted(self.grams, grams)
        many = np.searchsorted(self.grams, grams, side="right") - low
        seed = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        first = np.repeat(first, many)
        row, item, begin = rows[first], self.owner[seed], first - self.place[seed]
        order = np.lexsort((begin, item, row))
        row, item, begin = row[order], item[order], begin[order]
        # Inserted and dropped words move the supposed start, each by one.
        last = np.arange(len(row)) + self.needed[item] - 1
        start = np.flatnonzero(last < len(row))
        last = last[start]
        near = (row[last] == row[start]) & (item[last] == item[start]) & (begin[last] - begin[start] <= self.most_cost[item[start]])
        return row[start[near]], item[start[near]], begin[start[near]]


def aligned(items: Items, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
    """Best alignment of each item with each text that holds enough of its seeds."""
    stretches: list[list[int]] = []  # row, item, start and stop; those that overlap are one
    for r, i, b in zip(*(a.tolist() for a in items.finds(words, rows))):
        room = int(items.most_cost[i])
        start, stop = b - room, b + len(items.words[i]) + room
        if stretches and stretches[-1][:2] == [r, i] and start <= stretches[-1][3]:
            stretches[-1][3] = stop
        else:
            stretches.append([r, i, start, stop])
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for r, i, start, stop in stretches:
        first, end = (int(np.searchsorted(rows, r, side=side)) for side in ("left", "right"))
        start = max(first, start)
        score, low, high = alignment(items.words[i], words[start : min(end, stop)])
        shift = start - first
        best[r, i] = max(best.get((r, i), (0.0, 0, 0)), (score / len(items.words[i]), low + shift, high + shift))
    for (r, i), (score, low, high) in best.items():
        yield r, i, score, low, high


def find_items(texts: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Passages of ``texts`` (row_id, text) that reproduce ``items`` (item_id, text).

    Returns row_id, item (item_id), score, first_word and last_word: the best
    passage for each text and item whose score reaches ``least``. The score is
    the alignment's matches less its edits, over the item's words. Items with
    fewer than ``LEAST_WORDS`` words, null texts and null items match nothing.
    """
    spark = texts.sparkSession
    schema = f"row_id {texts.schema['row_id'].dataType.simpleString()}, {FINDS}"
    found = spark.createDataFrame([], schema)
    usable = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    numbered = usable.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.ceil(F.lit(max(1, usable.count()) / BLOCK_ITEMS))))
    for (part,) in numbered.select("part").distinct().sort("part").collect():
        block = Items(numbered.where(F.col("part") == part).sort("item_id", "text").collect(), least)
        shared = spark.sparkContext.broadcast(block)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                grams, _ = shared.value.seeds_of(*word_hashes(batch.column("text")))
                values, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["gram", "n"])

        seen = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        block.leave_out_commonest({r.gram: r.n for r in seen.collect()})  # at most one row for each n-gram of the block
        seeds = spark.sparkContext.broadcast(block)

        def align(batches: Iterator[pa.RecordBatch], seeds=seeds) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                ids = batch.column("row_id").to_pylist()
                finds = [
                    (ids[r], seeds.value.ids[i], score, low, high)
                    for r, i, score, low, high in aligned(seeds.value, *word_hashes(batch.column("text")))
                    if score >= least
                ]
                columns = [pa.array(c) for c in zip(*finds)]
                if finds:
                    yield pa.RecordBatch.from_arrays(columns, names=["row_id", "item", "score", "first_word", "last_word"])

        found = found.union(texts.select("row_id", "text").mapInArrow(align, schema))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that reproduces a benchmark item: doc_id, item_id, score and the passage's words."""
    texts = documents(spark, tables_dir).select(F.col("doc_id").alias("row_id"), "text")
    found = find_items(texts, read_table(spark, tables_dir, "benchmark"))
    return found.withColumnsRenamed({"row_id": "doc_id", "item": "item_id"})


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that reproduce no item, with their columns.

    Texts are known by their SHA-256, so that only digests are kept and joined;
    equal texts stay or go together, and null texts stay.
    """
    digest = F.sha2(F.col("text").cast("binary"), 256)
    found = find_items(docs.select(digest.alias("row_id"), "text"), items)
    leaked = written(found.select(F.col("row_id").alias("_leaked")).distinct(), "leaked-texts")
    return docs.join(leaked, digest == F.col("_leaked"), "left_anti")
