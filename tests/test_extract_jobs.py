"""Jobs over raw extract lines against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from caselens.plans import extracts as jobs
from row_comparison import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.json_scan, jobs.JSON_SCAN_SQL, False),
    (jobs.corrupt_json_lines, jobs.CORRUPT_JSON_LINES_SQL, False),
    (jobs.record_count_by_file, jobs.RECORD_COUNT_BY_FILE_SQL, False),
    (jobs.record_count_report, jobs.RECORD_COUNT_REPORT_SQL, False),
    (jobs.officer_report, jobs.OFFICER_REPORT_SQL, False),
    (jobs.top_agents_report, jobs.TOP_AGENTS_REPORT_SQL, False),
    (jobs.word_count_report, jobs.WORD_COUNT_REPORT_SQL, False),
    (jobs.mean_duration_report, jobs.MEAN_DURATION_REPORT_SQL, False),
    (jobs.extract_upsert, jobs.EXTRACT_UPSERT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql, ordered):
    folder, duck = tables
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck, sql), ordered)
