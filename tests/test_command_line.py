"""The command line: show a job, write the reports, reject a bad N before any work."""

from __future__ import annotations

import os

import pytest

from caselens.__main__ import JOBS, main


def test_show_prints_a_job(spark, sf_small, capsys):
    assert main(["show", "top_agents", sf_small, "--rows", "3"]) == 0
    assert "AGENT" in capsys.readouterr().out


def test_report_writes_six_reports(spark, sf_small, tmp_path, capsys):
    out = str(tmp_path / "reports")
    assert main(["report", sf_small, "--top-n", "5", "--out", out]) == 0
    version = os.listdir(os.path.join(out, "text"))[0]
    folders = sorted(d for d in os.listdir(os.path.join(out, "text", version)) if d.startswith("report="))
    assert folders == [f"report={name}" for name in ("agents", "count", "mean", "officers", "schema", "words")]


def test_bad_top_n_stops_before_spark_work(tmp_path):
    with pytest.raises(SystemExit):
        main(["report", str(tmp_path), "--top-n", "ten"])
    assert not os.listdir(tmp_path)


def test_every_job_is_offered():
    assert len(JOBS) >= 50
