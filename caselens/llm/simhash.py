"""Near-duplicate texts by SimHash fingerprints.

A fingerprint's bits are cut into segments of two, and each segment is mapped to
its count of ones. Two fingerprints that differ in r bits lie at most r apart in
these counts by Manhattan distance, so a range join over a grid of the counts
finds every pair within r bits, and the bits themselves decide.

The grid: the segments are dealt into r + 2 bands. Points at most r apart agree
in all counts of at least two bands, so each pair of bands makes one grid whose
cells hold the candidates. Within a cell a pair is compared if its total counts
are at most r apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from caselens.llm.arrays import whole_runs
from caselens.llm.components import connected_components
from caselens.llm.storage import documents, written

SHINGLE_WORDS = 4
MOST_BITS = 4
CELL_ROWS = 20_000  # larger cells are compared block by block


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 values of the text's word shingles, as a signed integer.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle; a
    text without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(text: str, shingle: int = SHINGLE_WORDS) -> Column:
    """Column of 64-bit fingerprints of the column ``text``."""

    @F.pandas_udf(LongType())
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return column(text)


def grid_cells(print_: Column, most_bits: int) -> Column:
    """The cells of a fingerprint: one for each pair of bands of segment counts."""
    odd = F.lit(0x5555555555555555)
    low, high = print_.bitwiseAND(odd), F.shiftrightunsigned(print_, 1).bitwiseAND(odd)
    # A segment's count of 0, 1 or 2 as two bits: both ones make 2, a single one makes 1.
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    bands = most_bits + 2
    masks = [sum(3 << 2 * s for s in range(32) if s % bands == band) for band in range(bands)]
    cells = []
    for a, b in combinations(range(bands), 2):
        mask = masks[a] | masks[b]
        cells.append(F.xxhash64(F.lit(a * bands + b), counts.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.array(*cells)


def links_in_cells(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect all fingerprints of a cell which are near each other.

    Rows come sorted by cell and number of ones. Pairs already connected by links
    found here are left out, so that a dense cell gives about as many links as
    fingerprints, not its square.
    """
    for table in whole_runs(batches, ["cell", "low", "high"]):
        prints = table.column("print").to_numpy()
        ones = np.bitwise_count(prints.view(np.uint64)).astype(np.int16)
        block, low, high = (table.column(c).to_numpy() for c in ("block", "low", "high"))
        new_run = np.ones(len(prints), dtype=bool)
        for key in (table.column("cell").to_numpy(), low, high):
            new_run[1:] &= key[1:] == key[:-1]
        run = np.cumsum(~new_run)
        group = np.arange(len(prints))
        first = np.arange(len(prints))
        step = 0
        while len(first):
            step += 1
            first = first[first + step < len(prints)]
            second = first + step
            near = (run[first] == run[second]) & (ones[second] - ones[first] <= most_bits)
            first, second = first[near], second[near]
            differ = np.bitwise_count((prints[first] ^ prints[second]).view(np.uint64))
            linked = (differ <= most_bits) & (group[first] != group[second])
            linked &= (low[first] == high[first]) | (block[first] != block[second])
            if linked.any():
                a, b = first[linked], second[linked]
                yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])
                smaller = np.minimum(group[a], group[b])
                for ends in (group[a], group[b], a, b):
                    np.minimum.at(group, ends, smaller)
                while (group[group] != group).any():
                    group = group[group]


def near_prints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``print`` at most ``most_bits`` apart."""
    cells = prints.select("print", F.explode(grid_cells(F.col("print"), most_bits)).alias("cell"))
    crowded = cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
    crowded = crowded.select("cell", F.ceil(F.col("count") / CELL_ROWS).alias("blocks"))
    dealt = cells.join(crowded, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("print"), "blocks"))
    # Every two blocks of a crowded cell meet once, and each block meets itself.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "print")
    key = ["cell", "low", "high"]
    dealt = dealt.repartition(*key).sortWithinPartitions(*key, F.bit_count("print"))
    return dealt.mapInArrow(lambda batches: links_in_cells(batches, most_bits), "a long, b long")


def near_duplicate_groups(marked: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Every row of ``marked`` with ``root``, which its whole group of near duplicates shares.

    ``marked`` has the rows' fingerprints in ``print``, see :func:`fingerprints`.
    Fingerprints at most ``most_bits`` apart are linked, and links carry on from
    text to text. Null, empty and blank texts have fingerprint 0 and link like
    any other. ``row_id`` is added and tells equal rows apart; other columns are
    kept, but for any named root.
    """
    marked = written(marked.drop("root").withColumn("row_id", F.monotonically_increasing_id()), "fingerprints")
    groups = connected_components(near_prints(marked.select("print").distinct(), most_bits))
    joined = marked.join(groups.toDF("_node", "_root"), F.col("print") == F.col("_node"), "left")
    return joined.withColumn("root", F.coalesce("_root", "print")).drop("_node", "_root")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    marked = documents(spark, tables_dir).select("doc_id", fingerprints("text").alias("print"))
    found = near_duplicate_groups(marked)
    smallest = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    prints = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.join(smallest, "root").select("doc_id", prints.alias("fingerprint"), "component_id")
