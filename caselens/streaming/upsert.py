"""Merging arriving extract files into a current-records table.

Each micro-batch of extract lines is scanned, and its valid records with a
RECORDID from dated extract files are added to the table as one change: a
folder with the batch's latest record per RECORDID. Readers take the latest
record over all changes (the greatest extract date, then file name, then line
number). So the work of a micro-batch follows its own size. Now and then the
changes so far are merged into one, which keeps reading cheap.
Corrupt lines go, unchanged, to a quarantine folder of their own.

Why this survives restarts: the stream's checkpoint records which files have
been applied, and the merge is idempotent and order-free ("keep the
greatest"), so a batch replayed after a stop -- even one whose change was
already written -- yields the same table, and files applied in any order or
grouping give the same final table. Quarantine output is written per batch and
attempt, and readers take one finished attempt per batch.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from caselens.operators.versions import candidates_of, extract_candidates, upsert_records
from caselens.plans.reports import new_version
from caselens.sources.extract import LINE_KEYS, LINE_TEXT, parsed_lines, quarantine_of, records_of
from caselens.sources.tables import APPLICATION_LINES, complete_folders, job_dir
from caselens.streaming.running import table_stream

MERGE_EVERY = 50  # micro-batches between two merges of all changes


def upsert_lines(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 run_until_caught_up: bool = True):
    """Keep ``table_dir`` current from a stream of extract lines."""
    spark = lines.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Parse the batch once; the quarantine and the merge both read it.
        parsed = parsed_lines(batch.select(*LINE_KEYS, LINE_TEXT)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantine_of(parsed).write.mode("errorifexists").parquet(
                f"{quarantine_dir.rstrip('/')}/batch={batch_id:020d}/attempt={uuid.uuid4().hex}"
            )
            change = upsert_records(None, candidates_of(records_of(parsed)))
            change.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/change={new_version()}")
        finally:
            parsed.unpersist()
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merge_changes(spark, table_dir)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    if run_until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_changes(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders that make up the table: the last merge and the changes after it."""
    changes = complete_folders(spark, f"{table_dir.rstrip('/')}/change=*")
    merged = [folder for folder in changes if folder.endswith("-merged")]
    return changes[changes.index(merged[-1]) :] if merged else changes


def merge_changes(spark: SparkSession, table_dir: str) -> None:
    """Write the current records as one folder that stands for all changes up to now.

    It is named after the last change that it holds, so that one written
    meanwhile still counts. Nothing is deleted.
    """
    changes = current_changes(spark, table_dir)
    if len(changes) > 1:
        current_records(spark, table_dir, changes).write.mode("errorifexists").parquet(f"{changes[-1]}-merged")


def current_records(spark: SparkSession, table_dir: str, changes: list[str] | None = None) -> DataFrame:
    """The latest record of every RECORDID in the table; no rows before the first change."""
    changes = current_changes(spark, table_dir) if changes is None else changes
    if not changes:
        none = spark.createDataFrame([], "file_name string, line_no bigint, line_text string")
        return upsert_records(None, extract_candidates(none))
    return upsert_records(None, spark.read.parquet(*changes))


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Every quarantined line, each batch read from exactly one finished attempt."""
    attempts = complete_folders(spark, f"{quarantine_dir.rstrip('/')}/batch=*/attempt=*")
    chosen = {attempt.rsplit("/", 1)[0]: attempt for attempt in attempts}
    if not chosen:
        return spark.createDataFrame([], "file_name string, line_no bigint, line_text string")
    return spark.read.parquet(*chosen.values())


def extract_upsert(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current-records table after merging every extract file that has arrived."""
    tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    base = job_dir(spark, f"extract_upsert-{tag}")
    lines = table_stream(spark, tables_dir, APPLICATION_LINES, max_files_per_trigger)
    upsert_lines(lines, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")
    return current_records(spark, f"{base}/table")
