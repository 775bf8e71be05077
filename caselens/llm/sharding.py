"""Placing records in weighted shards by rendezvous hashing.

Every shard bids for every record with a number drawn from the record's key and
the shard's index; the highest bid wins. A new shard changes only the records
for which it bids highest, so growing moves the least possible number of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.storage import documents

SHARDS = 16


def winning_shard(key: Sequence[str], weights: Sequence[float]) -> Column:
    """Index of the shard that wins the record; shard i gets a share of weights[i] / sum(weights).

    Null keys hash like any other value, so they share one shard.
    """
    bids = []
    for i, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(*key, F.lit(i)), 11) + 0.5) / F.lit(2.0**53)
        bids.append(F.struct((-F.lit(float(weight)) / F.ln(draw)).alias("bid"), F.lit(i).alias("shard")))
    return F.array_max(F.array(*bids))["shard"]


def numbered_within(df: DataFrame, group: str, output: str) -> DataFrame:
    """Number the rows of each ``group`` without gaps from 0, in the column ``output``.

    Rows are counted for each input split first, so that no task has to hold or
    sort a whole group, however large. ``df`` must come straight from stored
    files, whose splits are the same each time they are read.
    """
    placed = df.withColumn("_split", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    before = Window.partitionBy(group).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "_split").agg(F.count("*").alias("_n"))
    starts = starts.select(group, "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_split").orderBy("_place")) - 1
    numbered = placed.withColumn("_within", within).join(starts, [group, "_split"])
    return numbered.withColumn(output, F.col("_start") + F.col("_within")).drop("_split", "_place", "_start", "_within")


def assign_shards(df: DataFrame, key: Sequence[str], weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless place in its shard, to every row.

    Columns of these names are replaced. Rows with equal keys, null included,
    share a shard; an empty table stays empty.
    """
    return numbered_within(df.withColumn("shard", winning_shard(key, weights)), "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, and its shard if there were one more.

    A null text has no bytes: size 1, checksum 0.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        winning_shard(["doc_id"], [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    placed = assign_shards(sized, ["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
