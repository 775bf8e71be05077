"""Ranked search for texts that share rare terms with given items.

The index is partitioned by term: each owner holds the postings of terms of about
the same frequency, the rarest first. Items travel from owner to owner in bundles.
A bundle carries an accumulator for each item, the integer scores of the texts that
it has met so far, and every owner adds what its terms contribute. After an owner,
texts that can no longer reach the item's best ones are dropped: that bound is
exact, so nothing is lost. After the last owner, each item's best texts are chosen.

Postings and bundles are also split by groups of texts, so that the postings of a
very frequent term are spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.arrays import LOWER, RangeHashes, blocks, text_bytes, word_spans
from caselens.llm.storage import documents, written
from caselens.sources.tables import read_table

TOP = 10
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # runs of ASCII letters, digits and all other characters
OWNERS = 4
PASS_TERMS = 500_000  # terms of items handled in one pass over the texts
GROUP_BLOCKS = 8  # blocks of texts that one task scores together
ONE = 1_000_000_000
MOST_GAIN = 1_000_000  # ONE * tf // (1000 * tf + 8 * m) stays below this

# Bytes that no term holds: ASCII but for letters and digits.
BREAKS = np.ones(256, dtype=bool)
BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

INDEX = "ids array<long>, lengths array<long>, terms array<int>, slots array<int>, counts array<int>"
BEST = pa.schema({"row": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})
BUNDLE = "part long, query int, places array<int>, scores array<long>"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each term occurrence, A-Z lower-cased, and its row."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, BREAKS)
    return RangeHashes(data)(starts, ends), rows


def item_terms(text: str) -> Column:
    """The distinct terms of the column ``text``; null has none."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(TERM), F.lit(0)))


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Consecutive runs of ``values``, of the given sizes, as a list column."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


def posting_blocks(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: their ids and lengths in terms, and the postings of the vocabulary's terms."""
    for batch in blocks(batches):
        hashes, rows = term_hashes(batch.column("text"))
        lengths = np.bincount(rows, minlength=batch.num_rows)
        found = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[found] == hashes
        pairs, counts = np.unique(found[known] * np.int64(batch.num_rows) + rows[known], return_counts=True)
        columns = [
            pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id").cast(pa.int64())),
            *(lists(v, [len(v)], kind) for v, kind in (
                (lengths, pa.int64()), (pairs // batch.num_rows, pa.int32()), (pairs % batch.num_rows, pa.int32()), (counts, pa.int32())
            )),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["ids", "lengths", "terms", "slots", "counts"])


class Queries:
    """The terms of a pass over the texts, with their weights and owners, and the terms of each query."""

    def __init__(self, queries: list[list[str]]):
        texts = sorted({t for terms in queries for t in terms})
        hashes, _ = term_hashes(pa.array(texts, pa.string()))
        order = np.argsort(hashes)
        self.vocabulary = hashes[order]
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        index = dict(zip(texts, place.tolist()))
        self.terms = [np.array([index[t] for t in terms], dtype=np.int64) for terms in queries]

    def weigh(self, texts: int, length: int, held: dict[int, int]) -> None:
        """Set the weights from the number of texts, their total length, and how many texts hold each term."""
        self.texts, self.length = texts, length
        holders = np.array([held.get(t, 0) for t in range(len(self.vocabulary))])
        self.weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * h + 1))) for h in holders.tolist()], dtype=np.int64)
        # Each owner has the terms of a range of frequencies, ten times those of the one before.
        rarity = np.log10(max(1, texts) / np.maximum(holders, 1))
        self.owner = np.clip(OWNERS - 1 - np.floor(rarity), 0, OWNERS - 1).astype(np.int64)


def owned(batches: Iterator[pa.RecordBatch], queries: Queries, owner: int) -> Iterator[pa.RecordBatch]:
    """The blocks with only the postings of one owner's terms."""
    for batch in batches:
        terms = batch.column("terms")
        kept = queries.owner[terms.flatten().to_numpy()] == owner
        row = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
        sizes = np.bincount(row[kept], minlength=batch.num_rows)
        filtered = [lists(batch.column(c).flatten().to_numpy()[kept], sizes, pa.int32()) for c in ("terms", "slots", "counts")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("part", "block", "ids", "lengths")), *filtered], names=batch.schema.names)


def with_contributions(bundle: pa.Table, index: pa.Table, queries: Queries, owner: int, top: int) -> Iterator[tuple]:
    """Add an owner's contributions to every query's accumulator for one group of texts.

    Yields query, places, scores and the texts' ids; only texts that can still be among the ``top`` best.
    """
    index = index.sort_by("block").combine_chunks()
    column = {name: index.column(name).combine_chunks() for name in index.column_names}
    ids, lengths = column["ids"].flatten(), column["lengths"].flatten().to_numpy()
    terms, slots, counts = (column[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "slots", "counts"))
    texts, postings = (np.diff(column[c].offsets.to_numpy()) for c in ("ids", "terms"))
    places = slots + np.repeat(np.cumsum(texts) - texts, postings)  # among all texts of the group
    size = 10 + 90 * lengths * queries.texts // max(1, queries.length)
    gains = queries.weights[terms] * (ONE * counts // (1000 * counts + 8 * size[places]))
    order = np.argsort(terms, kind="stable")
    terms, places, gains = terms[order], places[order], gains[order]
    total = np.zeros(len(lengths), dtype=np.int64)
    for query, before, scores in zip(*(bundle.column(c) for c in ("query", "places", "scores"))):
        total[:] = 0
        total[before.values.to_numpy()] = scores.values.to_numpy()
        own = queries.terms[query.as_py()]
        mine = own[queries.owner[own] == owner]
        for low, high in zip(np.searchsorted(terms, mine), np.searchsorted(terms, mine, side="right")):
            total[places[low:high]] += gains[low:high]
        met = np.flatnonzero(total)
        if len(met) > top:
            least = np.partition(total[met], -top)[-top]
            rest = int(queries.weights[own[queries.owner[own] > owner]].sum()) * MOST_GAIN
            met = met[total[met] + rest >= least]
        yield query.as_py(), met, total[met], ids


def best_texts(row: int, places: np.ndarray, scores: np.ndarray, ids: pa.Array, top: int) -> pa.Table:
    """The ``top`` texts of one accumulator by score, equal scores by id, null first."""
    found = pa.table([pa.array(np.full(len(places), row)), ids.take(pa.array(places)), pa.array(scores)], schema=BEST)
    order = pc.sort_indices(found, sort_keys=[("score", "descending"), ("doc_id", "ascending")], null_placement="at_start")
    return found.take(order[:top])


def stage(queries: Broadcast, owner: int, numbers: list[int], top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with the bundles and postings of one group of texts; the last one gives each query's best texts."""

    def pass_on(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        last = owner == OWNERS - 1
        if not postings.num_rows or not bundle.num_rows:
            return BEST.empty_table() if last else bundle
        scored = list(with_contributions(bundle, postings, queries.value, owner, top))
        if last:
            return pa.concat_tables(best_texts(numbers[q], *found, top) for q, *found in scored)
        query, places, scores, _ = zip(*scored)
        sizes = [len(p) for p in places]
        columns = [pa.array(query, pa.int32()), lists(np.concatenate(places), sizes, pa.int32()), lists(np.concatenate(scores), sizes, pa.int64())]
        return pa.table([bundle.column("part"), *columns], names=bundle.column_names)

    return pass_on


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` texts of ``docs`` (doc_id, text) with the highest scores for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Only scores above 0 count;
    equal ones go by doc_id, null first. Items that are null or have no terms
    give no rows, equal rows of ``items`` count once, and each row of ``docs``
    is a text of its own. Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", item_terms("text").alias("terms")).where(F.size("terms") > 0).distinct()
    asked = written(asked.withColumn("row", F.monotonically_increasing_id()), "search-items")
    passes = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / PASS_TERMS)
    found = spark.createDataFrame([], "row long, doc_id long, score long")
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == number).select("row", "terms").collect()
        if rows:
            found = found.union(search_pass(docs, rows, top))
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first()))
    best = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(asked.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


def search_pass(docs: DataFrame, rows: list, top: int) -> DataFrame:
    """``row``, ``doc_id`` and ``score``: the best texts of each group of texts, for items of a bounded size."""
    spark = docs.sparkSession
    numbers = [r.row for r in rows]
    queries = Queries([r.terms for r in rows])
    vocabulary = spark.sparkContext.broadcast(queries.vocabulary)
    index = docs.select("doc_id", "text").mapInArrow(lambda batches: posting_blocks(batches, vocabulary.value), INDEX)
    index = written(index.withColumn("block", F.monotonically_increasing_id()), "search-index")
    lengths = index.select(F.size(F.filter("lengths", lambda n: n > 0)).alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("total"))
    size = lengths.agg(F.sum("n").alias("texts"), F.sum("total").alias("length"), F.count("*").alias("blocks")).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # a row for each term of the items at most
    queries.weigh(size.texts or 0, size.length or 0, dict(map(tuple, held)))
    shared = spark.sparkContext.broadcast(queries)

    parts = max(1, -(-size.blocks // GROUP_BLOCKS))
    index = index.select(F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part"), "block", "ids", "lengths", "terms", "slots", "counts")
    bundles = spark.range(parts).select(
        F.col("id").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(len(rows) - 1))).alias("query"),
        F.array().cast("array<int>").alias("places"), F.array().cast("array<long>").alias("scores"),
    )
    for owner in range(OWNERS):
        postings = index.mapInArrow(lambda batches, owner=owner: owned(batches, shared.value, owner), index.schema)
        kind = "row long, doc_id long, score long" if owner == OWNERS - 1 else BUNDLE
        bundles = bundles.groupBy("part").cogroup(postings.groupBy("part")).applyInArrow(stage(shared, owner, numbers, top), kind)
    return bundles


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
