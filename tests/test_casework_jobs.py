"""The jobs over time, place and people: reference SQL, and small cases where SQL says too little."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caselens.plans import casework as jobs
from row_comparison import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.agent_trend_by_year, jobs.AGENT_TREND_BY_YEAR_SQL),
    (jobs.officer_workload_by_ward, jobs.OFFICER_WORKLOAD_BY_WARD_SQL),
    (jobs.consultation_overlap, jobs.CONSULTATION_OVERLAP_SQL),
    (jobs.decision_times, jobs.DECISION_TIMES_SQL),
    (jobs.decision_outcomes_by_type_and_year, jobs.DECISION_OUTCOMES_BY_TYPE_AND_YEAR_SQL),
    (jobs.caseload_by_quarter, jobs.CASELOAD_BY_QUARTER_SQL),
    (jobs.late_loads, jobs.LATE_LOADS_SQL),
    (jobs.application_history, jobs.APPLICATION_HISTORY_SQL),
    (jobs.site_history, jobs.SITE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder, duck = tables
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck, sql))


def test_distinctive_words_match_a_plain_computation(spark, tables):
    folder, duck = tables
    rows = spark.read.parquet(f"{folder}/applications.parquet").select(
        "APPLICATIONTYPE", F.coalesce(F.array_distinct(jobs.words_of("CASETEXT")), F.array()).alias("words")
    ).collect()
    total, sizes = len(rows), Counter(r[0] for r in rows)
    using = Counter(w for r in rows for w in r[1])
    both = Counter((r[0], w) for r in rows for w in r[1])
    expected = {}
    for kind, size in sizes.items():
        scored = []
        for word, n_using in using.items():
            n = both[kind, word]
            if n * total <= n_using * size:
                continue
            cells = [
                (n, size, n_using), (size - n, size, total - n_using), (n_using - n, total - size, n_using),
                (total - size - n_using + n, total - size, total - n_using),
            ]
            score = 2 * sum(o * math.log(o * total / (a * b)) for o, a, b in cells if o)
            scored.append((-round(score, 6), word, n))
        expected[kind] = [(w, n) for _, w, n in sorted(scored)[:20]]
    found = {}
    for r in jobs.distinctive_words_by_type(spark, folder).orderBy("APPLICATIONTYPE", "rank").collect():
        found.setdefault(r.APPLICATIONTYPE, []).append((r.word, r.n))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items() if v}


def test_spellings_of_a_name_are_merged(spark, tmp_path):
    # Names made up for the test.
    officers = ["Zoë Hall", "zoe hall", " Zoe  Hall", "Zoë Hall", "", " ", None, "Al"]
    rows = [(name, None) for name in officers]
    spark.createDataFrame(rows, "CASEOFFICER string, AGENT string").write.parquet(f"{tmp_path}/applications.parquet")
    found = {tuple(r) for r in jobs.resolved_names(spark, str(tmp_path)).select("field", "name", "n_spellings", "n").collect()}
    assert found == {("CASEOFFICER", "Zoë Hall", 3, 4), ("CASEOFFICER", "Al", 1, 1)}


def test_reconciliation_covers_both_sides(spark, tables):
    folder, duck = tables
    found = jobs.extract_reconciliation(spark, folder).persist()
    ids = duck.execute("SELECT count(DISTINCT record_id) FROM applications").fetchone()[0]
    assert found.where("outcome <> 'extract_only'").count() == ids
    assert found.count() == found.select("record_id").distinct().count()
    assert found.where("outcome = 'changed'").where(F.size("changed_fields") == 0).count() == 0
    assert found.where("outcome = 'same'").where(F.size("changed_fields") > 0).count() == 0
    found.unpersist()
