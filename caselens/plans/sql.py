"""The SQL surface: a date function callable from SQL and queries over a named view.

``transformDate`` rewrites a day/month/year text as zero-padded ISO text
(``5/3/2015`` -> ``2015-03-05``) and gives null for anything that is not a
valid date. It is registered as a SQL function whose body is a native
expression, so Catalyst inlines it into generated code -- no Python runs per
row. Records are exposed to SQL as the temporary view ``publiccons``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.functions.dates import DMY_SHAPE, duckdb_dmy_date
from caselens.sources.tables import APPLICATIONS, read_table

VIEW = "publiccons"
DATE_FUNCTION = "transformDate"

# The consultation period of each record as dates; a text that is no date gives null.
PERIODS = f"""
SELECT record_id,
       CAST({DATE_FUNCTION}(PUBLICCONSULTATIONSTARTDATE) AS DATE) AS opened,
       CAST({DATE_FUNCTION}(PUBLICCONSULTATIONENDDATE) AS DATE) AS closed
FROM {VIEW}
"""

# Length in days of every period with both ends.
DURATIONS_QUERY = f"""
WITH periods AS ({PERIODS}),
lengths AS (SELECT record_id, date_diff(closed, opened) AS days FROM periods)
SELECT * FROM lengths WHERE days IS NOT NULL
"""

# Their mean.
AVERAGE_QUERY = f"SELECT mean(days) AS avg_days FROM ({DURATIONS_QUERY})"

# Both consultation dates of every record as ISO text.
ISO_DATES_QUERY = f"""
SELECT record_id, loaded_at,
       {DATE_FUNCTION}(PUBLICCONSULTATIONSTARTDATE) AS start_iso,
       {DATE_FUNCTION}(PUBLICCONSULTATIONENDDATE) AS end_iso
FROM {VIEW}
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``transformDate(text)`` for SQL in this session."""
    shape = DMY_SHAPE.replace("\\", "\\\\")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {DATE_FUNCTION}(text STRING) RETURNS STRING RETURN "
        f"CASE WHEN text RLIKE '{shape}' "
        "THEN CAST(TRY_CAST(array_join(reverse(split(text, '/')), '-') AS DATE) AS STRING) END"
    )


def register_view(df: DataFrame, name: str = VIEW) -> None:
    """Expose ``df`` to SQL under ``name``."""
    df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, records: DataFrame, query: str, view: str = VIEW) -> DataFrame:
    """Register the function and the view, then run ``query``."""
    register_functions(spark)
    register_view(records, view)
    return spark.sql(query)


def sql_consultation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``transformDate`` applied to both dates: ``record_id, loaded_at, start_iso, end_iso``."""
    return run_sql(spark, read_table(spark, tables_dir, APPLICATIONS), ISO_DATES_QUERY)


def sql_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's consultation length from SQL: ``record_id, days``."""
    return run_sql(spark, read_table(spark, tables_dir, APPLICATIONS), DURATIONS_QUERY)


def sql_average_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average consultation length from one SQL aggregate: ``avg_days``."""
    return run_sql(spark, read_table(spark, tables_dir, APPLICATIONS), AVERAGE_QUERY)


# Reference SQL (DuckDB) for the three jobs, over a view ``applications``.
def _duck_iso(col: str) -> str:
    return f"strftime({duckdb_dmy_date(col)}, '%Y-%m-%d')"


_DUCK_DAYS = (
    f"date_diff('day', CAST({_duck_iso('PUBLICCONSULTATIONSTARTDATE')} AS DATE), "
    f"CAST({_duck_iso('PUBLICCONSULTATIONENDDATE')} AS DATE))"
)
SQL_CONSULTATION_DATES_SQL = (
    f"SELECT record_id, loaded_at, {_duck_iso('PUBLICCONSULTATIONSTARTDATE')} AS start_iso, "
    f"{_duck_iso('PUBLICCONSULTATIONENDDATE')} AS end_iso FROM applications"
)
SQL_DURATIONS_SQL = (
    f"SELECT record_id, CAST({_DUCK_DAYS} AS INTEGER) AS days FROM applications "
    "WHERE PUBLICCONSULTATIONSTARTDATE <> '' AND PUBLICCONSULTATIONENDDATE <> '' "
    f"AND {_DUCK_DAYS} IS NOT NULL"
)
SQL_AVERAGE_DURATION_SQL = f"SELECT avg(days) AS avg_days FROM ({SQL_DURATIONS_SQL})"
