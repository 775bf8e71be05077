"""Report sets, run batches, versions and upserts checked against independent results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caselens.operators import ordering
from caselens.plans import extracts, reports
from caselens.sources import extract
from row_comparison import assert_same_rows, duck_rows, spark_rows

def test_run_status_matches_reference_sql(spark, duck, sf_small):
    got = spark_rows(extracts.run_requests_status(spark, sf_small))
    assert_same_rows(got, duck_rows(duck, extracts.RUN_REQUESTS_STATUS_SQL))


def test_full_report_equals_the_single_reports(spark, sf_small):
    out = tempfile.mkdtemp(prefix="caselens-full-")
    stacked = extracts.full_report(spark, sf_small, out_dir=out)
    got = {}
    for r in stacked.collect():
        got.setdefault(r["report"], []).append((r["line_no"], r["line"]))
    singles = {
        "schema": extracts.schema_report(spark, sf_small, out_dir=out + "-s"),
        "count": extracts.record_count_report(spark, sf_small, out_dir=out + "-c").select(F.lit(1), "line"),
        "officers": extracts.officer_report(spark, sf_small, out_dir=out + "-o"),
        "agents": extracts.top_agents_report(spark, sf_small, 10, out_dir=out + "-a"),
        "words": extracts.word_count_report(spark, sf_small, out_dir=out + "-w"),
        "mean": extracts.mean_duration_report(spark, sf_small, out_dir=out + "-m").select(F.lit(1), "line"),
    }
    for name, df in singles.items():
        assert sorted(got[name]) == sorted(tuple(r) for r in df.collect()), name
    # The written text of every report, part files in name order, is its lines in order.
    version = sorted(os.listdir(os.path.join(out, "text")))[-1]
    for name, lines in got.items():
        folder = os.path.join(out, "text", version, f"report={name}")
        text = []
        for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
            with open(os.path.join(folder, part), encoding="utf-8") as fh:
                text.extend(fh.read().split("\n")[:-1])
        assert text == [line for _, line in sorted(lines)], name


def test_run_batch_reports_equal_full_reports_of_each_subset(spark, sf_small, tmp_path):
    out = str(tmp_path / "runs")
    status = {r["run_id"]: r for r in extracts.run_requests_batch(spark, sf_small, out_dir=out).collect()}
    written = reports.current_reports(spark, out)
    lines = spark.read.parquet(os.path.join(sf_small, "application_lines.parquet"))
    runs = {r["run_id"]: r for r in spark.read.parquet(os.path.join(sf_small, "run_requests.parquet")).collect()}
    done = [rid for rid, r in status.items() if r["status"] == "done"]
    assert done and set(written.select("run_id").distinct().toPandas()["run_id"]) == set(done)
    for rid in done:
        pattern = runs[rid]["input_glob"].replace("*", "%")
        subset = lines.where(F.col("file_name").like(pattern))
        expected = extracts.report_set(spark, subset, str(tmp_path / f"one-{rid}"), max(status[rid]["top_n"], 0))
        mine = written.where(F.col("run_id") == rid).select("report", "line_no", "line")
        assert sorted(tuple(r) for r in mine.collect()) == sorted(tuple(r) for r in expected.collect()), rid


def test_bad_top_n_is_rejected_before_anything_runs(spark, sf_small):
    for bad in ("ten", "", " 7", "1e3", str(2**31)):
        with pytest.raises(extracts.InvalidTopN):
            extracts.top_agents_report(spark, sf_small, bad)
    assert extracts.parse_top_n("+7") == 7 and extracts.parse_top_n("-3") == -3


def test_numbering_matches_row_number(spark):
    df = spark.range(0, 20000, numPartitions=7).select(
        (F.col("id") % 97).alias("g"), (F.col("id") * 7919 % 10007).alias("v")
    )
    mine = ordering.number_rows(df, [F.col("v").desc()], ["g"])
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    ref = df.select("g", "v", F.row_number().over(w).cast("int").alias("line_no"))
    assert sorted(tuple(r) for r in mine.collect()) == sorted(tuple(r) for r in ref.collect())
    flat = ordering.number_rows(df.select("v").distinct(), [F.col("v").asc()])
    assert [r["line_no"] for r in flat.orderBy("v").collect()] == list(range(1, flat.count() + 1))


def test_a_plain_read_after_two_runs_gives_each_report_once(spark, sf_small, tmp_path):
    for _ in range(2):
        lines = extracts.officer_report(spark, sf_small, out_dir=str(tmp_path / "officers"))
        stacked = lines.withColumn("report", F.lit("officers"))
        reports.publish_reports(stacked, str(tmp_path / "set"), names=["officers", "agents"])
    expected = sorted(r.line for r in lines.collect())
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "officers")).collect()) == expected
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "set" / "text")).collect()) == expected
    assert spark.read.parquet(str(tmp_path / "set" / "table")).count() == len(expected)


def test_json_scan_keeps_one_row_per_non_blank_line(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "application_lines.parquet"))
    scanned = extract.scan_lines(lines)
    blank = lines.where(F.col("line_text").rlike(r"(?U)\A\s*\z")).count()
    assert scanned.count() == lines.count() - blank
    assert scanned.select("file_name", "line_no").distinct().count() == scanned.count()


def test_glob_matching_equals_like_on_every_pair(spark):
    # Made-up file names and patterns, including LIKE's own special characters.
    names = ["planning_extract_20150101_00000.json", "planning_extract_20160101_00001.json", "a%b_c.json",
             "axb_c.json", "x.json", "planning_extract_2015.json.bak"]
    globs = ["planning_extract_2015*.json", "*.json", "a%b_*", "*", "planning_extract_*_00001.json", "nothing*",
             "x.json", ""]
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    patterns = spark.createDataFrame([(g,) for g in globs], "input_glob string")
    got = sorted(tuple(r) for r in extracts.match_files(files, patterns).collect())
    import fnmatch

    want = sorted((g, n) for g in globs for n in names if fnmatch.fnmatchcase(n, g.replace("[", "[[]")))
    assert got == want


def test_full_report_without_a_persisted_copy_is_the_same(spark, sf_small, tmp_path):
    cached = extracts.full_report(spark, sf_small, out_dir=str(tmp_path / "a"))
    reread = extracts.full_report(spark, sf_small, out_dir=str(tmp_path / "b"), persist_input=False)
    assert sorted(map(tuple, cached.collect())) == sorted(map(tuple, reread.collect()))


def test_reports_over_json_files_equal_those_over_the_same_lines(spark, tmp_path):
    # Made-up records, with a blank and a broken line.
    lines = ['{"AGENT": "A", "CASEOFFICER": "B", "CASETEXT": "one two two"}', "", '{"AGENT": "A"}', '{"AGENT": ']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join(lines[:2]) + "\n")
    (tmp_path / "in" / "b.json").write_text("\n".join(lines[2:]) + "\n")
    table = spark.createDataFrame([("a", i, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line_text string")
    table.write.parquet(str(tmp_path / "tables" / "application_lines.parquet"))
    from_files = extracts.json_files_report(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "x"))
    from_table = extracts.full_report(spark, str(tmp_path / "tables"), out_dir=str(tmp_path / "y"))
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
    streamed = extract.stream_json_lines(spark, str(tmp_path / "in"))
    assert streamed.isStreaming and streamed.columns == ["file_name", "line_text"]
