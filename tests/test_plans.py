"""Physical plans: pruned scans, pushed filters, top-N without a global sort, no Python."""

from __future__ import annotations

import pytest

from caselens.plans import applications, extracts, sql


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job,columns", [
    (applications.distinct_officers, ["CASEOFFICER"]),
    (applications.top_agents, ["AGENT"]),
    (applications.word_counts, ["CASETEXT"]),
    (applications.mean_duration, ["PUBLICCONSULTATIONSTARTDATE", "PUBLICCONSULTATIONENDDATE"]),
])
def test_scan_reads_only_the_needed_columns(spark, sf_small, capsys, job, columns):
    plan = plan_of(job(spark, sf_small), capsys)
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(f.split(":")[0] for f in read.split(",")) == sorted(columns)


@pytest.mark.parametrize("job,column", [
    (applications.distinct_officers, "CASEOFFICER"),
    (applications.top_agents, "AGENT"),
    (applications.mean_duration, "PUBLICCONSULTATIONSTARTDATE"),
])
def test_missing_value_filters_reach_the_scan(spark, sf_small, capsys, job, column):
    plan = plan_of(job(spark, sf_small), capsys)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert f"IsNotNull({column})" in pushed and f"Not(EqualTo({column},))" in pushed


def test_top_n_is_taken_per_task_not_by_a_global_sort(spark, sf_small, capsys):
    plan = plan_of(applications.top_agents(spark, sf_small), capsys)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert plan.count("HashAggregate") >= 2  # partial and final


@pytest.mark.parametrize("job", [
    applications.word_counts, applications.mean_duration, applications.duration_days, applications.field_fill_profile,
    applications.invalid_consultation_dates, applications.latest_application_versions, extracts.json_scan,
    sql.sql_durations, sql.sql_average_duration,
])
def test_no_python_in_the_plan(spark, sf_small, capsys, job):
    plan = plan_of(job(spark, sf_small), capsys)
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_mean_is_one_global_aggregate(spark, sf_small, capsys):
    plan = plan_of(applications.mean_duration(spark, sf_small), capsys)
    assert "SinglePartition" in plan and "hashpartitioning" not in plan
