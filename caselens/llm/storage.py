"""Writing intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.sources.tables import job_dir, read_table

DOCUMENTS = "documents"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of texts: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, DOCUMENTS)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost, and generated row ids keep their values.
    """
    path = job_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
