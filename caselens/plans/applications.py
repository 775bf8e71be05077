"""Jobs over the ``applications`` record table.

Each job takes ``(spark, tables_dir)``, reads ``<tables_dir>/applications.parquet``
and returns a DataFrame. The record table is Parquet, so every job's
projection and its null/empty-string filters reach the scan (``ReadSchema``
and ``PushedFilters``); nothing is collected to the driver.

Counts include repeated rows and later versions of a record unless a job says
otherwise; values compare as exact strings.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions.dates import dmy_date, duckdb_dmy_date
from caselens.operators import durations, profile, sketches, versions, words
from caselens.sources.tables import APPLICATIONS, read_table

ROW_ID = ("record_id", "loaded_at")
OFFICER = "CASEOFFICER"
AGENT = "AGENT"
TEXT = "CASETEXT"
START = durations.START
END = durations.END
ANALYSED_FIELDS = (OFFICER, AGENT, TEXT, START, END)


def _apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, APPLICATIONS)


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of application rows: ``n``."""
    return profile.record_count(_apps(spark, tables_dir))


def distinct_officers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty case officers, in code-point order: ``CASEOFFICER``."""
    return profile.distinct_values(_apps(spark, tables_dir), OFFICER)


def top_agents(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` agents with the most applications: ``AGENT, n``."""
    return profile.top_values(_apps(spark, tables_dir), AGENT, n)


def agent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per agent, every agent: ``AGENT, n``."""
    return profile.value_counts(_apps(spark, tables_dir), AGENT)


def officer_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per case officer: ``CASEOFFICER, n``."""
    return profile.value_counts(_apps(spark, tables_dir), OFFICER)


def top_officers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` case officers with the most applications: ``CASEOFFICER, n``."""
    return profile.top_values(_apps(spark, tables_dir), OFFICER, n)


def non_empty_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that names an agent: ``record_id, loaded_at, AGENT``."""
    return profile.non_empty_values(_apps(spark, tables_dir), AGENT, keep=ROW_ID)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every case-text word, most frequent first: ``word, n``."""
    return words.word_counts(_apps(spark, tables_dir), TEXT)


def top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent case-text words: ``word, n``."""
    return words.top_words(_apps(spark, tables_dir), TEXT, n)


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence with its row: ``record_id, loaded_at, word``."""
    return words.word_tokens(_apps(spark, tables_dir), TEXT, keep=ROW_ID)


def word_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, rows using it and total occurrences: ``word, n_records, n``."""
    return words.word_record_counts(_apps(spark, tables_dir), TEXT)


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both consultation dates parsed: ``record_id, loaded_at, start_date, end_date``."""
    return durations.normalize_dates(
        _apps(spark, tables_dir), {START: "start_date", END: "end_date"}, keep=ROW_ID
    )


def complete_date_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with both date texts present, texts unchanged."""
    return durations.complete_date_pairs(_apps(spark, tables_dir).select(*ROW_ID, START, END))


def duration_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's consultation length: ``record_id, loaded_at, days``."""
    return durations.duration_days(_apps(spark, tables_dir), keep=ROW_ID)


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact consultation length: ``days, n``."""
    return durations.duration_histogram(_apps(spark, tables_dir))


def mean_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consultation length: ``total_days, n, mean_days_int, mean_days``."""
    return durations.mean_duration(_apps(spark, tables_dir))


class MalformedDateError(ValueError):
    """A present consultation date text is not a valid day/month/year date."""


def strict_mean_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`mean_duration`, refusing to answer if any present date text is malformed.

    The check and the mean are one pass; the first malformed text stops it.
    The job then fails with a :class:`MalformedDateError` naming the text. The
    one-row result is computed eagerly so that the refusal happens here, not later.
    """
    result = durations.strict_mean_duration(_apps(spark, tables_dir))
    try:
        rows = result.collect()
    except Exception as exc:
        if "malformed consultation date text" not in str(exc):
            raise
        raise MalformedDateError(str(exc).split("SQLSTATE")[0].strip()) from exc
    return spark.createDataFrame(rows, result.schema)


def mean_duration_by_officer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consultation length per non-empty case officer."""
    apps = profile.non_empty(_apps(spark, tables_dir), OFFICER)
    return durations.mean_duration_by(apps, [OFFICER])


def mean_duration_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consultation length per calendar year of the start date."""
    year = F.year(dmy_date(START)).cast("int").alias("start_year")
    return durations.mean_duration_by(_apps(spark, tables_dir), [year])


def invalid_consultation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present date texts that are no date: ``record_id, loaded_at, date_column, date_text``."""
    return durations.invalid_date_texts(_apps(spark, tables_dir), [START, END], keep=ROW_ID)


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile length: ``median_days, p90_days``."""
    q = durations.duration_quantiles(_apps(spark, tables_dir), [0.5, 0.9])
    a, b = q.columns
    return q.select(F.col(a).alias("median_days"), F.col(b).alias("p90_days"))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once: ``record_id, loaded_at, copies``.

    The table guarantees that rows equal in (record_id, loaded_at) are equal
    in every column, so only those two columns are shuffled.
    """
    return profile.duplicate_rows(_apps(spark, tables_dir), ident=ROW_ID, row_key=ROW_ID)


def field_fill_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, empty, blank and filled counts of the five analysed fields."""
    return profile.field_fill_profile(_apps(spark, tables_dir), ANALYSED_FIELDS)


def approx_distinct_officers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct case officers: ``n_officers``."""
    return sketches.approx_distinct(_apps(spark, tables_dir), OFFICER).withColumnRenamed("_n", "n_officers")


def approx_distinct_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct agents: ``n_agents``."""
    return sketches.approx_distinct(_apps(spark, tables_dir), AGENT).withColumnRenamed("_n", "n_agents")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size of the case texts: ``n_words``."""
    return sketches.approx_distinct_words(_apps(spark, tables_dir), TEXT).withColumnRenamed("_n", "n_words")


def approx_top_agents(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Heaviest agents from bounded-size summaries: ``AGENT, n``."""
    return sketches.approx_top_values(_apps(spark, tables_dir), AGENT, n)


def approx_top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Most frequent words from bounded-size summaries: ``word, n``."""
    return sketches.approx_top_words(_apps(spark, tables_dir), TEXT, n)


def latest_application_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current version of every record, written as a new table version.

    Returns the written table. ``out_dir`` defaults to a folder under the
    session's shared checkpoint folder.
    """
    from caselens.plans.tables import publish_table
    from caselens.sources.tables import job_dir

    current = versions.latest_versions(_apps(spark, tables_dir))
    return publish_table(current, out_dir or job_dir(spark, "latest_application_versions"))


# Decisions that grant permission, as the records spell them.
APPROVALS = ("Approved", "Approved with Conditions")
# The status of a decided application.
DECIDED = "Decided"


def decision_outcomes_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per application type over the current version of every record.

    Columns: APPLICATIONTYPE, n (current records), n_decided, n_approved,
    n_refused and approval_rate (approved over decided; null when nothing is
    decided). Re-delivered records count once, in their latest state.
    """
    current = versions.latest_versions(
        _apps(spark, tables_dir).select("record_id", "loaded_at", "APPLICATIONTYPE", "STATUS", "DECISION")
    )
    decided = F.col("STATUS") == DECIDED
    out = current.groupBy("APPLICATIONTYPE").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(decided).alias("n_decided"),
        F.count_if(decided & F.col("DECISION").isin(*APPROVALS)).alias("n_approved"),
        F.count_if(decided & (F.col("DECISION") == "Refused")).alias("n_refused"),
    )
    rate = F.when(F.col("n_decided") > 0, F.col("n_approved").cast("double") / F.col("n_decided").cast("double"))
    return out.select("*", rate.alias("approval_rate")).orderBy("APPLICATIONTYPE")


def received_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per year received, over the current version of every record.

    Columns: received_year (from a valid day/month/year RECEIVEDDATE; null
    for records without one), n, n_decided and mean_days (mean consultation
    length of the year's records that have one).
    """
    current = versions.latest_versions(
        _apps(spark, tables_dir).select("record_id", "loaded_at", "RECEIVEDDATE", "STATUS", START, END)
    )
    staged = current.select(
        F.year(dmy_date("RECEIVEDDATE")).cast("int").alias("received_year"),
        (F.col("STATUS") == DECIDED).alias("_decided"),
        durations.days_between(START, END).alias("_days"),
    )
    return staged.groupBy("received_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_decided").alias("n_decided"),
        F.avg("_days").alias("mean_days"),
    ).orderBy("received_year")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each job above returns, over a view
# ``applications`` of the same table. Tests compare the jobs with these.

# A day/month/year text parsed to a date in DuckDB, null when it is no date.
def _duckdb_date(col: str) -> str:
    return duckdb_dmy_date(col)


_START_DATE = _duckdb_date(START)
_END_DATE = _duckdb_date(END)
_DAYS = f"date_diff('day', {_START_DATE}, {_END_DATE})"
# Java lower-cases dotted capital I to 'i' plus a combining dot; DuckDB to 'i'.
_LOWER_TEXT = "lower(replace(CASETEXT, 'İ', 'i̇'))"
_WORDS = (
    f"SELECT record_id, loaded_at, word FROM (SELECT record_id, loaded_at, "
    f"unnest(regexp_split_to_array({_LOWER_TEXT}, '[ ,.:;?]')) AS word "
    f"FROM applications WHERE CASETEXT IS NOT NULL) WHERE regexp_full_match(word, '[a-z]+')"
)
_MEAN_COLUMNS = (
    "CAST(sum(days) AS BIGINT) AS total_days, count(days) AS n, "
    "CAST(CASE WHEN count(days) > 0 THEN trunc(sum(days) / count(days)) END AS BIGINT) AS mean_days_int, "
    "CASE WHEN count(days) > 0 THEN CAST(sum(days) AS DOUBLE) / count(days) END AS mean_days"
)

RECORD_COUNT_SQL = "SELECT count(*) AS n FROM applications"
DISTINCT_OFFICERS_SQL = (
    "SELECT DISTINCT CASEOFFICER FROM applications WHERE CASEOFFICER <> '' ORDER BY CASEOFFICER"
)
TOP_AGENTS_SQL = (
    "SELECT AGENT, count(*) AS n FROM applications WHERE AGENT <> '' "
    "GROUP BY AGENT ORDER BY n DESC, AGENT LIMIT 10"
)
AGENT_COUNTS_SQL = (
    "SELECT AGENT, count(*) AS n FROM applications WHERE AGENT <> '' GROUP BY AGENT ORDER BY n DESC, AGENT"
)
OFFICER_CASE_COUNTS_SQL = (
    "SELECT CASEOFFICER, count(*) AS n FROM applications WHERE CASEOFFICER <> '' "
    "GROUP BY CASEOFFICER ORDER BY n DESC, CASEOFFICER"
)
TOP_OFFICERS_SQL = (
    "SELECT CASEOFFICER, count(*) AS n FROM applications WHERE CASEOFFICER <> '' "
    "GROUP BY CASEOFFICER ORDER BY n DESC, CASEOFFICER LIMIT 5"
)
NON_EMPTY_AGENTS_SQL = "SELECT record_id, loaded_at, AGENT FROM applications WHERE AGENT <> ''"
WORD_TOKENS_SQL = _WORDS
WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word ORDER BY n DESC, word"
TOP_WORDS_SQL = f"SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word ORDER BY n DESC, word LIMIT 20"
WORD_RECORD_COUNTS_SQL = (
    "SELECT word, count(*) AS n_records, CAST(sum(k) AS BIGINT) AS n FROM ("
    "SELECT rid, word, count(*) AS k FROM (SELECT row_number() OVER () AS rid, "
    f"unnest(regexp_split_to_array({_LOWER_TEXT}, '[ ,.:;?]')) AS word FROM applications "
    "WHERE CASETEXT IS NOT NULL) WHERE regexp_full_match(word, '[a-z]+') GROUP BY rid, word"
    ") GROUP BY word ORDER BY n DESC, word"
)
NORMALIZE_DATES_SQL = (
    f"SELECT record_id, loaded_at, {_START_DATE} AS start_date, {_END_DATE} AS end_date FROM applications"
)
COMPLETE_DATE_PAIRS_SQL = (
    f"SELECT record_id, loaded_at, {START}, {END} FROM applications WHERE {START} <> '' AND {END} <> ''"
)
DURATION_DAYS_SQL = (
    f"SELECT record_id, loaded_at, CAST({_DAYS} AS INTEGER) AS days FROM applications WHERE {_DAYS} IS NOT NULL"
)
DURATION_HISTOGRAM_SQL = (
    f"SELECT days, count(*) AS n FROM ({DURATION_DAYS_SQL}) GROUP BY days ORDER BY days"
)
MEAN_DURATION_SQL = f"SELECT {_MEAN_COLUMNS} FROM ({DURATION_DAYS_SQL})"
_GROUP_MEAN_COLUMNS = (
    "count(days) AS n, CAST(sum(days) AS BIGINT) AS total_days, "
    "CAST(trunc(sum(days) / count(days)) AS BIGINT) AS mean_days_int, "
    "CAST(sum(days) AS DOUBLE) / count(days) AS mean_days"
)
MEAN_DURATION_BY_OFFICER_SQL = (
    f"SELECT CASEOFFICER, {_GROUP_MEAN_COLUMNS} FROM (SELECT CASEOFFICER, {_DAYS} AS days FROM applications "
    f"WHERE CASEOFFICER <> '') WHERE days IS NOT NULL GROUP BY CASEOFFICER"
)
MEAN_DURATION_BY_YEAR_SQL = (
    f"SELECT CAST(year({_START_DATE}) AS INTEGER) AS start_year, {_GROUP_MEAN_COLUMNS} FROM "
    f"(SELECT *, {_DAYS} AS days FROM applications) WHERE days IS NOT NULL GROUP BY 1"
)
INVALID_CONSULTATION_DATES_SQL = (
    f"SELECT record_id, loaded_at, '{START}' AS date_column, {START} AS date_text FROM applications "
    f"WHERE {START} <> '' AND {_START_DATE} IS NULL UNION ALL "
    f"SELECT record_id, loaded_at, '{END}', {END} FROM applications WHERE {END} <> '' AND {_END_DATE} IS NULL"
)
DUPLICATE_ROWS_SQL = (
    "SELECT record_id, loaded_at, count(*) AS copies FROM applications "
    "GROUP BY ALL HAVING count(*) > 1"
).replace("GROUP BY ALL", "GROUP BY " + ", ".join(
    ["record_id", "APPLICATIONREF", "CASEOFFICER", "AGENT", "CASETEXT", START, END, "RECEIVEDDATE",
     "APPLICATIONTYPE", "STATUS", "DECISION", "WARD", "LOCATION", "loaded_at"]))
FIELD_FILL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, count(*) FILTER ({f} IS NULL) AS n_null, count(*) FILTER ({f} = '') AS n_empty, "
    f"count(*) FILTER ({f} <> '' AND regexp_full_match({f}, '\\s*')) AS n_blank, "
    f"count(*) FILTER ({f} <> '' AND NOT regexp_full_match({f}, '\\s*')) AS n_value FROM applications"
    for f in ANALYSED_FIELDS
)
LATEST_APPLICATION_VERSIONS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) "
    "AS rn FROM applications) WHERE rn = 1"
)
_CURRENT = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS rn "
    "FROM applications) WHERE rn = 1)"
)
DECISION_OUTCOMES_BY_TYPE_SQL = (
    "SELECT APPLICATIONTYPE, count(*) AS n, count(*) FILTER (STATUS = 'Decided') AS n_decided, "
    "count(*) FILTER (STATUS = 'Decided' AND DECISION IN ('Approved', 'Approved with Conditions')) AS n_approved, "
    "count(*) FILTER (STATUS = 'Decided' AND DECISION = 'Refused') AS n_refused, "
    "CASE WHEN count(*) FILTER (STATUS = 'Decided') > 0 THEN "
    "CAST(count(*) FILTER (STATUS = 'Decided' AND DECISION IN ('Approved', 'Approved with Conditions')) AS DOUBLE) "
    "/ count(*) FILTER (STATUS = 'Decided') END AS approval_rate "
    f"FROM {_CURRENT} GROUP BY APPLICATIONTYPE ORDER BY APPLICATIONTYPE"
)
RECEIVED_BY_YEAR_SQL = (
    f"SELECT CAST(year({_duckdb_date('RECEIVEDDATE')}) AS INTEGER) AS received_year, count(*) AS n, "
    f"count(*) FILTER (STATUS = 'Decided') AS n_decided, avg({_DAYS}) AS mean_days "
    f"FROM {_CURRENT} GROUP BY 1 ORDER BY 1"
)
_ANY_MALFORMED = (
    f"EXISTS (SELECT 1 FROM applications WHERE ({START} <> '' AND {_START_DATE} IS NULL) "
    f"OR ({END} <> '' AND {_END_DATE} IS NULL))"
)
STRICT_MEAN_DURATION_SQL = f"SELECT * FROM ({MEAN_DURATION_SQL}) WHERE NOT {_ANY_MALFORMED}"
