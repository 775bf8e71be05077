"""Jobs over raw JSON Lines extracts stored as ``application_lines``.

The table holds one row per extract line (``file_name``, ``line_no``,
``line_text``). Every non-blank line is a record; a line that is not exactly
one JSON object is a corrupt record with all fields null. Parsing is a narrow
per-line projection; the report analyses then run as ordinary aggregates.

Jobs that deliver text reports publish them as new versions under a folder of
the session's shared checkpoint folder (or ``out_dir``) and return the report
lines from a materialised copy (a checkpoint or the published table), so that
reading the result does not recompute the analyses.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions.dates import duckdb_dmy_date
from caselens.functions.json_lines import RECORD_FIELDS
from caselens.functions.text import is_blank
from caselens.operators import versions
from caselens.plans import reports
from caselens.sources import extract, schema
from caselens.sources.tables import APPLICATION_LINES, RUN_REQUESTS, job_dir, read_table, shared_dir

DEFAULT_TOP_N = 10

# An accepted N argument: optional sign, then ASCII digits, nothing else.
TOP_N_SHAPE = r"\A[+-]?[0-9]+\z"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

MATCH_PARTS = 64


class InvalidTopN(ValueError):
    """The N argument of the top-agents report is not a 32-bit integer."""


def parse_top_n(text: str | int) -> int:
    """Validate an N argument as typed: optional sign and digits, 32-bit range."""
    if isinstance(text, int) and not isinstance(text, bool):
        value = text
    elif isinstance(text, str) and re.fullmatch(r"[+-]?[0-9]+", text):
        value = int(text)
    else:
        raise InvalidTopN(f"N must be an integer, got {text!r}")
    if not INT_MIN <= value <= INT_MAX:
        raise InvalidTopN(f"N must fit a 32-bit integer, got {text!r}")
    return value


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, APPLICATION_LINES)


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank extract line as a record with the named fields and ``is_corrupt``."""
    return extract.scan_lines(_lines(spark, tables_dir))


def corrupt_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, unchanged."""
    return extract.corrupt_lines(_lines(spark, tables_dir))


def record_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: ``n_lines``, ``n_records`` (non-blank) and ``n_corrupt``."""
    return extract.count_lines_by_file(_lines(spark, tables_dir))


def inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field path of the merged extract schema with its type: ``path, data_type``."""
    return schema.schema_paths_frame(spark, schema.infer_schema(spark, _lines(spark, tables_dir)))


# ------------------------------------------------------------------ reports


def _deliver(spark: SparkSession, name: str, lines: DataFrame, out_dir: str | None) -> DataFrame:
    """Checkpoint report lines, publish them as text, and return them."""
    frozen = lines.select(F.col("line_no").cast("int"), "line").checkpoint(eager=True)
    reports.publish_lines(frozen, out_dir or job_dir(spark, name))
    return frozen


def schema_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged extract schema as a text tree: ``line_no, line``."""
    parsed = extract.parsed_lines(_lines(spark, tables_dir).select(extract.LINE_TEXT))
    return _deliver(spark, "schema_report", reports.schema_report(spark, reports.merged_schemas(parsed)), out_dir)


def record_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The number of extract records as one line: ``line``."""
    records = extract.extract_records(_lines(spark, tables_dir))
    return _deliver(spark, "record_count_report", reports.count_report(records), out_dir).select("line")


def officer_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct case officers of the extract, one per line, sorted: ``line_no, line``."""
    records = extract.extract_records(_lines(spark, tables_dir))
    return _deliver(spark, "officer_report", reports.officer_report(records), out_dir)


def top_agents_report(spark: SparkSession, tables_dir: str, n: str | int = DEFAULT_TOP_N,
                      out_dir: str | None = None) -> DataFrame:
    """``[count]<TAB>agent`` lines for the top N agents: ``line_no, line``.

    N is validated before anything is read or written; below 0 it acts as 0.
    """
    top_n = max(parse_top_n(n), 0)
    records = extract.extract_records(_lines(spark, tables_dir))
    return _deliver(spark, "top_agents_report", reports.top_agents_report(records, top_n), out_dir)


def word_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``[count]<TAB>word`` for every word, most frequent first: ``line_no, line``."""
    records = extract.extract_records(_lines(spark, tables_dir))
    return _deliver(spark, "word_count_report", reports.word_count_report(records), out_dir)


def mean_duration_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Truncated and exact mean consultation length as one line: ``line``."""
    records = extract.extract_records(_lines(spark, tables_dir))
    return _deliver(spark, "mean_duration_report", reports.mean_report(records), out_dir).select("line")


def written_officer_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the officer report as text and read the written lines back: ``line``.

    Shows the text sink end to end: what a downstream reader of the report
    folder gets is exactly the report's lines.
    """
    records = extract.extract_records(_lines(spark, tables_dir))
    lines = reports.officer_report(records).checkpoint(eager=True)
    folder = reports.publish_lines(lines, out_dir or job_dir(spark, "written_officer_report"))
    return spark.read.text(folder).select(F.col("value").alias("line"))


def report_set(spark: SparkSession, lines: DataFrame, out_dir: str, n: int, persist_input: bool = True) -> DataFrame:
    """The six reports over ``lines``, published under ``out_dir``; returns the published table.

    The parsed lines are kept for the second of two passes, one for the schema
    and one for everything else. With ``persist_input=False`` they are parsed
    again instead, which is cheaper than spilling them when the input is far
    larger than the cluster's memory and disk.
    """
    shared_dir(spark)
    parsed = extract.parsed_lines(lines.select(extract.LINE_TEXT)).select(*extract.HIDDEN)
    if persist_input:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return reports.publish_reports(reports.all_reports(spark, parsed, n), out_dir)
    finally:
        if persist_input:
            parsed.unpersist()


def full_report(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, out_dir: str | None = None,
                persist_input: bool = True) -> DataFrame:
    """All six reports over the whole extract: ``report, line_no, line``."""
    top_n = max(parse_top_n(n), 0)
    folder = out_dir or job_dir(spark, "full_report")
    return report_set(spark, _lines(spark, tables_dir), folder, top_n, persist_input=persist_input)


def json_files_report(spark: SparkSession, path: str, n: int = DEFAULT_TOP_N, out_dir: str | None = None) -> DataFrame:
    """All six reports over the JSON Lines files under ``path``: ``report, line_no, line``."""
    top_n = max(parse_top_n(n), 0)
    return report_set(spark, extract.read_json_lines(spark, path), out_dir or job_dir(spark, "json_files_report"), top_n)


# --------------------------------------------------------------- run requests


def _glob_to_like(glob: F.Column) -> F.Column:
    """A file-name glob (``*`` = any text) as a LIKE pattern with ``\\`` escapes."""
    escaped = F.regexp_replace(glob, r"([\\%_])", r"\\$1")
    return F.regexp_replace(escaped, r"\*", "%")


def match_files(files: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pairs of ``input_glob`` and file where the pattern matches the file name.

    ``files`` has ``file_name`` (plus any columns, kept); ``patterns`` has
    distinct values of ``input_glob``. A match must start with the pattern's
    text before its first ``*``. So each file is keyed by its prefixes of the
    lengths that occur, and only pairs with equal prefixes are tested with LIKE.
    Patterns that start with ``*`` share the empty prefix with all files, so
    every prefix is split over ``MATCH_PARTS`` keys.
    """
    globs = patterns.select(
        "input_glob",
        _glob_to_like(F.col("input_glob")).alias("_like"),
        F.regexp_extract(F.col("input_glob"), r"^([^*]*)", 1).alias("_prefix"),
    ).withColumn("_length", F.length("_prefix"))
    lengths = globs.agg(F.sort_array(F.collect_set("_length"))).first()[0]  # no more than a file name is long
    parts = F.sequence(F.lit(0), F.lit(MATCH_PARTS - 1))
    globs = globs.withColumn("_part", F.explode(parts))
    keyed = files.withColumn("_part", F.pmod(F.hash("file_name"), F.lit(MATCH_PARTS)))
    keyed = keyed.withColumn("_length", F.explode(F.lit(lengths).cast("array<int>")))
    keyed = keyed.withColumn("_prefix", F.substring("file_name", 1, F.col("_length")))
    pairs = keyed.join(globs, ["_part", "_length", "_prefix"])
    return pairs.where(F.expr("file_name LIKE _like ESCAPE '\\\\'")).select("input_glob", *files.columns)


def _requested_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``input_glob, file_name, records``: the files of each requested pattern with their non-blank lines."""
    files = _lines(spark, tables_dir).groupBy("file_name").agg(F.count_if(~is_blank(F.col("line_text"))).alias("records"))
    return match_files(files, read_table(spark, tables_dir, RUN_REQUESTS).select("input_glob").distinct())


def _checked_requests(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Every request with its pattern, status, parsed N and size of input."""
    number = F.when(F.col("top_n").rlike(TOP_N_SHAPE), F.col("top_n").try_cast("int"))
    sizes = files.groupBy("input_glob").agg(F.count(F.lit(1)).cast("int").alias("_files"), F.sum("records").alias("_records"))
    joined = runs.select("run_id", "input_glob", number.alias("top_n")).join(sizes, "input_glob", "left")
    status = F.when(F.col("top_n").isNull(), "bad_top_n").when(F.col("_files").isNull(), "no_input").otherwise("done")
    return joined.select(
        "input_glob",
        "run_id",
        status.alias("status"),
        "top_n",
        F.coalesce("_files", F.lit(0)).alias("n_files"),
        F.when(status == "done", F.col("_records")).alias("n_records"),
    )


def run_requests_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation and input size of every requested run.

    Columns: run_id, status (``bad_top_n``, ``no_input`` or ``done``), top_n,
    n_files, n_records.
    """
    runs = read_table(spark, tables_dir, RUN_REQUESTS)
    return _checked_requests(runs, _requested_files(spark, tables_dir)).drop("input_glob")


def run_requests_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve every run request: validate it, then write six reports for each good one.

    A run is ``bad_top_n`` when its N is not a 32-bit integer, ``no_input``
    when its pattern matches no extract file, else ``done``. Validation is
    finished before anything is written.

    Each line that a done run reads is parsed and cut into words once, for the
    tallies of its file. The reports of a pattern add up the tallies of its
    files; runs with the same pattern share them and differ in N only. One job
    writes each run's reports under
    ``<out_dir>/text/version=<stamp>/run_id=<id>/report=<name>``. Rejected
    runs write nothing; a run's reports depend only on its own files and N.
    """
    base = out_dir or job_dir(spark, "run_requests_batch")
    shared_dir(spark)
    files = _requested_files(spark, tables_dir).checkpoint(eager=True)
    checked = _checked_requests(read_table(spark, tables_dir, RUN_REQUESTS), files).checkpoint(eager=True)
    done = checked.where("status = 'done'").select("input_glob", "run_id", "top_n")
    if done.isEmpty():
        return checked.drop("input_glob")
    key = ["input_glob"]
    files = files.join(done, key, "left_semi").select(*key, "file_name")
    wanted = _lines(spark, tables_dir).join(files, "file_name", "left_semi").select("file_name", extract.LINE_TEXT)
    parsed = extract.parsed_lines(wanted).select("file_name", *extract.HIDDEN).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        of_files = reports.tallied(reports.record_entries(extract.records_of(parsed, ["file_name"]), ["file_name"]), ["file_name"])
        of_patterns = of_files.join(files, "file_name").drop("file_name").unionByName(reports.no_records(files.select(*key).distinct()))
        lines = reports.tally_lines(reports.tallied(of_patterns, key), key)
        shapes = files.join(parsed, "file_name", "left")
        schema = reports.schema_report(spark, reports.merged_schemas(shapes, key), key)
        lines = lines.unionByName(schema.withColumn("report", F.lit("schema")))
        lines = lines.join(done, key).where((F.col("report") != "agents") | (F.col("line_no") <= F.col("top_n")))
        reports.publish_reports(lines.select("run_id", "report", "line_no", "line"), base, ["run_id", "report"])
    finally:
        parsed.unpersist()
    return checked.drop("input_glob")


# ------------------------------------------------------------------- upsert


def extract_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every RECORDID across all extract files, newest extract winning."""
    return versions.upsert_records(None, versions.extract_candidates(_lines(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views ``application_lines``
# and ``run_requests`` of the same tables. Tests compare the jobs with these.

_VALID = "coalesce(CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END, false)"
_NOT_BLANK = "NOT regexp_full_match(line_text, '\\s*')"
_FIELDS = ", ".join(f"CASE WHEN {_VALID} THEN line_text->>'$.{f}' END AS {f}" for f in RECORD_FIELDS)
_RECORD_ID = (
    f"CASE WHEN {_VALID} THEN CASE WHEN json_type(line_text, '$.RECORDID') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(line_text->>'$.RECORDID' AS BIGINT) END END AS RECORDID"
)
JSON_SCAN_SQL = (
    f"SELECT file_name, line_no, NOT {_VALID} AS is_corrupt, {_RECORD_ID}, {_FIELDS} "
    f"FROM application_lines WHERE {_NOT_BLANK}"
)
CORRUPT_JSON_LINES_SQL = (
    f"SELECT file_name, line_no, line_text FROM application_lines WHERE {_NOT_BLANK} AND NOT {_VALID}"
)
RECORD_COUNT_BY_FILE_SQL = (
    f"SELECT file_name, count(*) AS n_lines, count(*) FILTER ({_NOT_BLANK}) AS n_records, "
    f"count(*) FILTER ({_NOT_BLANK} AND NOT {_VALID}) AS n_corrupt FROM application_lines GROUP BY file_name"
)
_RECORDS = f"({JSON_SCAN_SQL})"
RECORD_COUNT_REPORT_SQL = f"SELECT CAST(count(*) AS VARCHAR) AS line FROM {_RECORDS}"
OFFICER_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY CASEOFFICER) AS INTEGER) AS line_no, CASEOFFICER AS line "
    f"FROM (SELECT DISTINCT CASEOFFICER FROM {_RECORDS} WHERE CASEOFFICER <> '') ORDER BY line_no"
)
WRITTEN_OFFICER_REPORT_SQL = f"SELECT DISTINCT CASEOFFICER AS line FROM {_RECORDS} WHERE CASEOFFICER <> ''"
TOP_AGENTS_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, AGENT) AS INTEGER) AS line_no, "
    "'[' || n || ']' || chr(9) || AGENT AS line FROM (SELECT AGENT, count(*) AS n FROM "
    f"{_RECORDS} WHERE AGENT <> '' GROUP BY AGENT ORDER BY n DESC, AGENT LIMIT 10) ORDER BY line_no"
)
_EXTRACT_WORDS = (
    "SELECT word FROM (SELECT unnest(regexp_split_to_array(lower(replace(CASETEXT, 'İ', 'i̇')), "
    f"'[ ,.:;?]')) AS word FROM {_RECORDS} WHERE CASETEXT IS NOT NULL) WHERE regexp_full_match(word, '[a-z]+')"
)
WORD_COUNT_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS line_no, "
    f"'[' || n || ']' || chr(9) || word AS line FROM (SELECT word, count(*) AS n FROM ({_EXTRACT_WORDS}) "
    "GROUP BY word) ORDER BY line_no"
)
_EXTRACT_DAYS = (
    f"SELECT date_diff('day', {duckdb_dmy_date('PUBLICCONSULTATIONSTARTDATE')}, "
    f"{duckdb_dmy_date('PUBLICCONSULTATIONENDDATE')}) AS days FROM {_RECORDS}"
)
# Six decimals rounded half away from zero, by exact integer arithmetic.
MEAN_DURATION_REPORT_SQL = (
    "SELECT CASE WHEN n = 0 THEN 'null [null]' ELSE "
    "CAST(CAST(trunc(total / n) AS BIGINT) AS VARCHAR) || ' [' || "
    "(CASE WHEN total < 0 AND q > 0 THEN '-' ELSE '' END) || CAST(q // 1000000 AS VARCHAR) || '.' || "
    "lpad(CAST(q % 1000000 AS VARCHAR), 6, '0') || ']' END AS line FROM ("
    "SELECT total, n, CASE WHEN n > 0 THEN (2 * abs(total) * 1000000 + n) // (2 * n) END AS q FROM ("
    f"SELECT CAST(sum(days) AS HUGEINT) AS total, count(days) AS n FROM ({_EXTRACT_DAYS}) WHERE days IS NOT NULL))"
)
EXTRACT_UPSERT_SQL = (
    "SELECT RECORDID, extract_date, file_name, line_no, APPLICATIONREF, CASEOFFICER, AGENT, CASETEXT, "
    "PUBLICCONSULTATIONSTARTDATE, PUBLICCONSULTATIONENDDATE FROM (SELECT *, row_number() OVER ("
    "PARTITION BY RECORDID ORDER BY extract_date DESC, file_name DESC, line_no DESC) AS rn FROM ("
    "SELECT *, CAST(try_strptime(regexp_extract(file_name, 'planning_extract_([0-9]{8})', 1), '%Y%m%d') AS DATE) "
    f"AS extract_date FROM {_RECORDS}) WHERE NOT is_corrupt AND RECORDID IS NOT NULL AND extract_date IS NOT NULL"
    ") WHERE rn = 1"
)
RUN_REQUESTS_STATUS_SQL = r"""
WITH files AS (
  SELECT file_name, count(*) FILTER (NOT regexp_full_match(line_text, '\s*')) AS recs
  FROM application_lines GROUP BY file_name),
runs AS (
  SELECT run_id,
         CASE WHEN regexp_full_match(top_n, '[+-]?[0-9]+') THEN TRY_CAST(top_n AS INTEGER) END AS n_ok,
         replace(replace(replace(replace(input_glob, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%') AS pat
  FROM run_requests)
SELECT run_id,
       CASE WHEN n_ok IS NULL THEN 'bad_top_n' WHEN count(f.file_name) = 0 THEN 'no_input' ELSE 'done' END AS status,
       n_ok AS top_n, CAST(count(f.file_name) AS INTEGER) AS n_files,
       CASE WHEN n_ok IS NOT NULL AND count(f.file_name) > 0 THEN CAST(sum(recs) AS BIGINT) END AS n_records
FROM runs LEFT JOIN files f ON f.file_name LIKE pat ESCAPE '\'
GROUP BY run_id, n_ok
"""
