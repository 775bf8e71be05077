"""From raw documents to sharded training data, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.decontamination import clean_documents
from caselens.llm.language_id import identify_languages, learned_model
from caselens.llm.mixing import mix_sources, taken_texts, word_count
from caselens.llm.sharding import assign_shards
from caselens.llm.simhash import fingerprints, near_duplicate_groups
from caselens.llm.storage import written
from caselens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the identifier accepts.

    Null texts and texts without letters go. Without any labelled text there is
    nothing to judge by, and all documents stay.
    """
    model = learned_model(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model)
    return found.where("accepted").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    A null doc_id counts as the largest. Texts without words are copies of one another.
    """
    grouped = near_duplicate_groups(docs.withColumn("print", fingerprints("text")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    chosen = grouped.groupBy("root").agg(F.min_by("row_id", order).alias("row_id")).select("row_id")
    return grouped.join(chosen, "row_id", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that reproduce no benchmark item; null and empty texts reproduce none."""
    return clean_documents(docs, read_table(spark, tables_dir, "benchmark")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix: a row for each run of words that it takes, so parts of a document may come up to three times.

    Texts without words have nothing to take and go.
    """
    sized = docs.withColumns({"size": word_count(), "text_hash": F.xxhash64("text")})
    mixed = mix_sources(sized, ["doc_id", "text_hash"]).where(F.size("placements") > 0)
    mixed = mixed.withColumn("text", F.explode(taken_texts("text", "placements")))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All rows with their shard and their slot in it; rows with equal doc_id share a shard."""
    return assign_shards(docs, ["doc_id"])


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
