"""Mixing sources to target weights.

The words of each source are laid end to end and cut into blocks of a fixed
length. Every output slot belongs to one source and asks for one of its blocks
through a pseudorandom permutation of their indexes, so a source is read evenly:
no block comes a second time before all have come once. The slots of all sources
are dealt over the output shards by one more permutation, which gives each shard
a multinomial draw of sources, conditioned on the totals that the targets set.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from caselens.llm.storage import documents, written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
MOST_REPEATS = 3
SLOTS_IN_TASK = 1 << 18
CHUNKS = 4096  # parts of a source whose lengths are added up separately
ROWS_AT_ONCE = 256
SEED = 20240229


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1 for each seed: Feistel rounds, repeated until in range."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, s = half[todo], mask[todo], seed[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + s + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def permuted_index(index: pd.Series, size: pd.Series, seed: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), seed.to_numpy()))


def source_targets(sized: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target`` of each source, from rows with source and size.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the
    total size by weight. A target stops at three times its source's size; what
    is over is shared by the others. One row per source is sorted here, never the
    records.
    """
    everything = Window.partitionBy()
    ranked = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = ranked.withColumn("weight", (rank - 1) % 3 + 1).withColumn("most", MOST_REPEATS * F.col("source_size"))
    # Level: words for each unit of weight when all sources before this one are full.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", (F.sum("source_size").over(everything) - full) / left)
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    target = F.least(F.col("most").cast("double"), F.max(fits).over(everything) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(records: DataFrame, order: list[str]) -> DataFrame:
    """Decide how often and where the mix takes every part of every record.

    ``records`` needs ``source`` and ``size``, its length in words; ``order``
    names columns that fix the order of records within a source. Every row comes
    back with ``source_size``, ``target`` and ``placements``: an array of
    (epoch, shard, slot, first_word, n_words), one for each time that a block
    with some of its words is taken. Rows without words, and rows that the mix
    leaves out, have an empty array. Columns of these names are replaced.
    """
    hashed = F.xxhash64(*order)
    parts = records.drop("source_size", "target", "placements").withColumn("_chunk", F.pmod(hashed, F.lit(CHUNKS)))
    same_part = Window.partitionBy("source", "_chunk").orderBy(hashed, *order)
    parts = (
        parts.withColumn("_nth", F.row_number().over(same_part))
        .withColumn("_first", F.sum("size").over(same_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("_id", F.monotonically_increasing_id())
    )
    parts = written(parts.drop("_nth"), "mix-records")

    lengths = parts.groupBy("source", "_chunk").agg(F.sum("size").alias("size"))
    targets = source_targets(lengths)
    before = Window.partitionBy("source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = lengths.select(
        F.col("source").alias("s"), F.col("_chunk").alias("c"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_start")
    )

    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    quota = F.least(F.round(F.col("target") * blocks / F.col("source_size")).cast("long"), MOST_REPEATS * blocks)
    quotas = targets.where("source_size > 0").select("source", blocks.alias("blocks"), quota.alias("quota"))
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    quotas = quotas.withColumn("offset", F.coalesce(F.sum("quota").over(earlier), F.lit(0)))
    quotas = quotas.withColumn("slots", F.sum("quota").over(Window.partitionBy()))
    quotas = written(quotas, "mix-quotas")
    # A few rows become very many here, so the number of tasks follows the slots and not the bytes before.
    tasks = (quotas.agg(F.max("slots")).first()[0] or 0) // SLOTS_IN_TASK + 1
    step = 1 << 14
    slots = (
        quotas.where("quota > 0")
        .withColumn("low", F.explode(F.sequence(F.lit(0).cast("long"), F.col("quota") - 1, F.lit(step).cast("long"))))
        .repartition(tasks, "source", "low")
        .withColumn("k", F.explode(F.sequence("low", F.least(F.col("low") + step, "quota") - 1)))
        .withColumn("block", permuted_index(F.col("k") % F.col("blocks"), "blocks", F.xxhash64("source", F.lit(SEED))))
        .withColumn("place", permuted_index(F.col("offset") + F.col("k"), "slots", F.lit(SEED).cast("long")))
        .select(
            F.col("source").alias("s"),
            F.col("block").alias("b"),
            F.floor(F.col("k") / F.col("blocks")).alias("epoch"),
            F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"),
            (F.col("place") % SHARD_BLOCKS).alias("slot"),
        )
    )

    first = F.col("_start") + F.col("_first")
    pieces = (
        parts.where("size > 0")
        .select("_id", "source", "_chunk", "_first", "size")
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("_chunk") == F.col("c")))
        .select("_id", "source", "size", first.alias("first"))
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / BLOCK_WORDS), F.floor((F.col("first") + F.col("size") - 1) / BLOCK_WORDS))))
        .withColumn("from", F.greatest(F.col("block") * BLOCK_WORDS - F.col("first"), F.lit(0)))
        .withColumn("to", F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("first"), F.col("size")))
    )
    placement = F.struct("epoch", "shard", "slot", F.col("from").alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))
    taken = (
        pieces.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .groupBy(F.col("_id").alias("i"))
        .agg(F.sort_array(F.collect_list(placement)).alias("placements"))
    )
    targets = targets.withColumnRenamed("source", "s")
    return (
        parts.join(taken, F.col("_id") == F.col("i"), "left")
        .join(targets, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("placements", F.coalesce("placements", F.array().cast(taken.schema["placements"].dataType)))
        .drop("s", "i", "_id", "_chunk", "_first")
    )


@F.arrow_udf(ArrayType(StringType()))
def taken_texts(texts: pa.Array, placements: pa.Array) -> pa.Array:
    """For each epoch, the runs of words that the mix takes from a text, with the spaces between them.

    Only a few rows at a time become Python objects, which take many times the memory.
    """
    kind = pa.list_(pa.string())
    few = ((texts.slice(n, ROWS_AT_ONCE), placements.slice(n, ROWS_AT_ONCE)) for n in range(0, len(texts), ROWS_AT_ONCE))
    return pa.concat_arrays([pa.array([], kind), *(pa.array(_runs(t.to_pylist(), p.to_pylist()), kind) for t, p in few)])


def _runs(texts: list[str | None], placements: list[list[dict]]) -> list[list[str]]:
    out = []
    for text, taken in zip(texts, placements):
        runs: list[list[int]] = []
        for p in sorted(taken, key=lambda p: (p["epoch"], p["first_word"])):
            if runs and runs[-1][0] == p["epoch"] and runs[-1][2] == p["first_word"]:
                runs[-1][2] += p["n_words"]
            else:
                runs.append([p["epoch"], p["first_word"], p["first_word"] + p["n_words"]])
        spans = [m.span() for m in re.finditer(WORD, text)] if runs else []
        out.append([text if b - a == len(spans) else text[spans[a][0] : spans[b - 1][1]] for _, a, b in runs])
    return out


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document; a null text has none."""
    sized = documents(spark, tables_dir).select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("text_hash"))
    taken = F.aggregate("placements", F.lit(0).cast("long"), lambda n, p: n + p["n_words"])
    return mix_sources(sized, ["doc_id", "text_hash"]).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def word_count():
    """Number of words of ``text``; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
