"""The SQL surface against its reference SQL in DuckDB, and the registered function."""

from __future__ import annotations

import pytest

from caselens.plans import sql as jobs
from row_comparison import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.sql_consultation_dates, jobs.SQL_CONSULTATION_DATES_SQL),
    (jobs.sql_durations, jobs.SQL_DURATIONS_SQL),
    (jobs.sql_average_duration, jobs.SQL_AVERAGE_DURATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf_small, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(duck, sql))


@pytest.mark.parametrize(
    "text,iso",
    [
        ("05/03/2015", "2015-03-05"),
        ("5/3/2015", "2015-03-05"),
        ("29/02/2016", "2016-02-29"),
        ("29/02/2015", None),
        ("31/04/2015", None),
        ("01/13/2015", None),
        ("2015-03-05", None),
        ("05/03/15", None),
        (" 05/03/2015", None),
        ("05/03/2015 ", None),
        ("05/03/2015\n", None),
        ("05/03/2015 10:00", None),
        ("", None),
        (None, None),
    ],
)
def test_transform_date(spark, text, iso):
    jobs.register_functions(spark)
    got = spark.sql("SELECT transformDate(t) AS iso FROM VALUES (CAST(:t AS STRING)) AS v(t)", args={"t": text}).first()
    assert got["iso"] == iso


def test_transform_date_runs_without_python(spark, sf_small, capsys):
    capsys.readouterr()
    jobs.sql_durations(spark, sf_small).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "transformDate" not in plan or "Python" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_function_equals_sql_function(spark, sf_small):
    from pyspark.sql import functions as F

    from caselens.functions.dates import iso_date_text

    apps = spark.read.parquet(f"{sf_small}/applications.parquet")
    jobs.register_functions(spark)
    both = apps.select(
        iso_date_text("PUBLICCONSULTATIONSTARTDATE").alias("a"),
        F.expr("transformDate(PUBLICCONSULTATIONSTARTDATE)").alias("b"),
    )
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_dates_hold_under_a_lenient_parser_policy(spark):
    from pyspark.sql import functions as F

    from caselens.functions.dates import dmy_date

    jobs.register_functions(spark)
    df = spark.createDataFrame([("31/04/2015",), ("29/02/2015",), ("5/3/2015",)], "t string")
    previous = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        rows = df.select(dmy_date("t").cast("string").alias("d"), F.expr("transformDate(t)").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", previous)
    assert [(r["d"], r["s"]) for r in rows] == [(None, None), (None, None), ("2015-03-05", "2015-03-05")]
