"""Streaming results equal the batch results; sketches stay within their stated error."""

from __future__ import annotations

import os

import pytest
from caselens.operators import durations, sketches
from caselens.plans import applications
from caselens.streaming import  upsert


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_heavy_hitters_with_tiny_capacity_keep_their_bound(spark):
    # Made-up values: one hot key holding a third of all rows, and a long tail.
    values = [("hot",)] * 3000 + [(f"v{i % 1500}",) for i in range(6000)]
    df = spark.createDataFrame(values, "value string").repartition(4)
    got = {r[0]: r[1] for r in sketches.heavy_hitters(df, "value", 5, relative_error=0.01).collect()}
    assert abs(got["hot"] - 3000) <= 0.01 * len(values)


def test_quantiles_within_rank_error(spark, sf_small):
    apps = spark.read.parquet(os.path.join(sf_small, "applications.parquet"))
    days = sorted(r["days"] for r in durations.duration_days(apps).collect())
    got = applications.approx_duration_quantiles(spark, sf_small).first()
    n = len(days)
    for value, p in ((got["median_days"], 0.5), (got["p90_days"], 0.9)):
        lo, hi = days.index(value), n - 1 - days[::-1].index(value)
        assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n


def test_an_upsert_reads_finished_changes_only_and_rewrites_none(spark, tmp_path):
    # Made-up extract lines: the second file holds a newer version of record 1 and a broken line.
    def line(day, record, agent):
        return (f"planning_extract_201501{day:02d}_00000.json", record, f'{{"RECORDID": {record}, "AGENT": "{agent}"}}')

    kind = "file_name string, line_no bigint, line_text string"
    source, table, quarantine, ck = (str(tmp_path / name) for name in ("in", "t", "q", "ck"))
    assert upsert.current_records(spark, table).count() == upsert.quarantined_lines(spark, quarantine).count() == 0
    spark.createDataFrame([line(1, 1, "A"), line(1, 2, "B")], kind).write.parquet(f"{source}/a")
    upsert.upsert_lines(spark.readStream.schema(kind).parquet(f"{source}/*"), table, quarantine, ck)
    spark.createDataFrame([line(2, 1, "C"), ("planning_extract_20150102_00000.json", 9, "{")], kind).write.parquet(f"{source}/b")
    upsert.upsert_lines(spark.readStream.schema(kind).parquet(f"{source}/*"), table, quarantine, ck)
    changes = upsert.current_changes(spark, table)
    assert [spark.read.parquet(c).count() for c in changes] == [2, 1]
    # Attempts that stopped part-way, with rows of their own.
    for folder in (f"{table}/change=99999999999999999999-00000000", f"{quarantine}/batch={1:020d}/attempt=z"):
        spark.read.parquet(changes[0]).write.parquet(folder)
        os.remove(f"{folder}/_SUCCESS")
    assert _rows(upsert.current_records(spark, table).select("RECORDID", "AGENT")) == [(1, "C"), (2, "B")]
    assert _rows(upsert.quarantined_lines(spark, quarantine).select("line_text")) == [("{",)]
