"""Each job over the applications table against its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from caselens.plans import applications as jobs
from row_comparison import assert_same_rows, duck_rows, spark_rows

# (job, reference SQL, whether the row order is part of the result)
CASES = [
    (jobs.record_count, jobs.RECORD_COUNT_SQL, False),
    (jobs.distinct_officers, jobs.DISTINCT_OFFICERS_SQL, True),
    (jobs.top_agents, jobs.TOP_AGENTS_SQL, True),
    (jobs.agent_counts, jobs.AGENT_COUNTS_SQL, True),
    (jobs.officer_case_counts, jobs.OFFICER_CASE_COUNTS_SQL, True),
    (jobs.top_officers, jobs.TOP_OFFICERS_SQL, True),
    (jobs.non_empty_agents, jobs.NON_EMPTY_AGENTS_SQL, False),
    (jobs.word_tokens, jobs.WORD_TOKENS_SQL, False),
    (jobs.word_counts, jobs.WORD_COUNTS_SQL, True),
    (jobs.top_words, jobs.TOP_WORDS_SQL, True),
    (jobs.word_record_counts, jobs.WORD_RECORD_COUNTS_SQL, True),
    (jobs.normalize_dates, jobs.NORMALIZE_DATES_SQL, False),
    (jobs.complete_date_pairs, jobs.COMPLETE_DATE_PAIRS_SQL, False),
    (jobs.duration_days, jobs.DURATION_DAYS_SQL, False),
    (jobs.duration_histogram, jobs.DURATION_HISTOGRAM_SQL, True),
    (jobs.mean_duration, jobs.MEAN_DURATION_SQL, False),
    (jobs.mean_duration_by_officer, jobs.MEAN_DURATION_BY_OFFICER_SQL, False),
    (jobs.mean_duration_by_year, jobs.MEAN_DURATION_BY_YEAR_SQL, False),
    (jobs.invalid_consultation_dates, jobs.INVALID_CONSULTATION_DATES_SQL, False),
    (jobs.duplicate_rows, jobs.DUPLICATE_ROWS_SQL, False),
    (jobs.field_fill_profile, jobs.FIELD_FILL_PROFILE_SQL, False),
    (jobs.latest_application_versions, jobs.LATEST_APPLICATION_VERSIONS_SQL, False),
    (jobs.decision_outcomes_by_type, jobs.DECISION_OUTCOMES_BY_TYPE_SQL, True),
    (jobs.received_by_year, jobs.RECEIVED_BY_YEAR_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql, ordered):
    folder, duck = tables
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck, sql), ordered)


def test_strict_mean_answers_when_every_date_is_valid(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from caselens.functions.dates import is_invalid_date_text

    apps = spark.read.parquet(f"{sf_small}/applications.parquet")
    cleaned = apps.where(~is_invalid_date_text(F.col(jobs.START)) & ~is_invalid_date_text(F.col(jobs.END)))
    cleaned.write.parquet(str(tmp_path / "applications.parquet"))
    strict = jobs.strict_mean_duration(spark, str(tmp_path)).collect()
    assert strict == jobs.mean_duration(spark, str(tmp_path)).collect() and len(strict) == 1
    with pytest.raises(jobs.MalformedDateError):
        jobs.strict_mean_duration(spark, sf_small)
