"""Jobs that follow applications over time, place and people.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that speak of
current records take the version of each record that was loaded last.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caselens.functions.dates import dmy_date, duckdb_dmy_date, is_present
from caselens.functions.json_lines import APPLICATION_FIELDS
from caselens.functions.text import words_of
from caselens.operators.profile import non_empty
from caselens.operators.versions import extract_candidates, latest_by_key, latest_versions
from caselens.plans.applications import AGENT, APPROVALS, END, OFFICER, START, TEXT
from caselens.plans.tables import publish_table
from caselens.sources.tables import APPLICATION_LINES, APPLICATIONS, job_dir, read_table

DECISION_DATES = "decision_dates"
EXTRACT_LOADS = "extract_loads"
KIND = "APPLICATIONTYPE"

LATE_AFTER_DAYS = 30
SITE_RADIUS = 100  # metres
TOP_WORDS = 20


def _current(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    apps = read_table(spark, tables_dir, APPLICATIONS)
    return latest_versions(apps.select("record_id", "loaded_at", *cols))


def agent_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per agent and year received, and the change from the year before."""
    apps = non_empty(read_table(spark, tables_dir, APPLICATIONS).select(AGENT, "RECEIVEDDATE"), AGENT)
    counts = apps.groupBy(AGENT, F.year(dmy_date("RECEIVEDDATE")).alias("received_year")).agg(F.count("*").alias("n"))
    by_year = Window.partitionBy(AGENT).orderBy("received_year")
    follows = F.lag("received_year").over(by_year) == F.col("received_year") - 1
    before = F.when(follows, F.lag("n").over(by_year)).otherwise(0)
    return counts.withColumn("change", F.when(F.col("received_year").isNotNull(), F.col("n") - before))


def officer_workload_by_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per case officer and ward."""
    apps = non_empty(read_table(spark, tables_dir, APPLICATIONS).select(OFFICER, "WARD"), OFFICER)
    return apps.groupBy(OFFICER, "WARD").agg(F.count("*").alias("n"))


def consultation_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open consultations per ward and day.

    Openings and closings are added up per ward and day first, so a long
    consultation costs two rows, not one for each of its days.
    """
    periods = _current(spark, tables_dir, "WARD", START, END).select(
        "WARD", dmy_date(START).alias("first"), dmy_date(END).alias("last")
    ).where("first <= last")
    marks = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step")),
    )
    steps = periods.select("WARD", F.inline(marks)).groupBy("WARD", "day").agg(F.sum("step").alias("step"))
    by_day = Window.partitionBy("WARD").orderBy("day")
    spans = steps.select(
        "WARD",
        "day",
        F.sum("step").over(by_day).alias("n_open"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("last"),
    ).where("n_open > 0")
    return spans.select("WARD", F.explode(F.sequence("day", "last")).alias("day"), "n_open")


def _decided(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Current records with a decision, and the date of it where the register has one."""
    apps = non_empty(_current(spark, tables_dir, KIND, "DECISION", *cols), "DECISION")
    dates = read_table(spark, tables_dir, DECISION_DATES)
    return apps.join(dates.select("record_id", dmy_date("DECISIONDATE").alias("decided")), "record_id", "left")


def decision_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from receipt to decision, mean and median, per application type and year decided."""
    days = F.datediff("decided", dmy_date("RECEIVEDDATE"))
    timed = _decided(spark, tables_dir, "RECEIVEDDATE").withColumn("days", days).where("days IS NOT NULL")
    return timed.groupBy(KIND, F.year("decided").alias("decision_year")).agg(
        F.count("*").alias("n"), F.avg("days").alias("mean_days"), F.median("days").alias("median_days")
    )


def decision_outcomes_by_type_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions, approvals and refusals per application type and year decided."""
    outcomes = _decided(spark, tables_dir).groupBy(KIND, F.year("decided").alias("decision_year")).agg(
        F.count("*").alias("n_decided"),
        F.count_if(F.col("DECISION").isin(*APPROVALS)).alias("n_approved"),
        F.count_if(F.col("DECISION") == "Refused").alias("n_refused"),
    )
    return outcomes.withColumn("approval_rate", F.col("n_approved") / F.col("n_decided"))


def caseload_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications received, decided and still open per application type and quarter, without gaps.

    Withdrawn and invalid applications are left out, as are those whose dates do
    not tell when they were received or decided.
    """
    apps = _current(spark, tables_dir, KIND, "STATUS", "DECISION", "RECEIVEDDATE").where("STATUS NOT IN ('Withdrawn', 'Invalid')")
    dates = read_table(spark, tables_dir, DECISION_DATES).select("record_id", dmy_date("DECISIONDATE").alias("decided"))
    known = apps.join(dates, "record_id", "left").withColumn("received", dmy_date("RECEIVEDDATE"))
    known = known.select(KIND, "received", F.when(is_present("DECISION"), F.struct("decided")).alias("decision"))
    known = known.where("received IS NOT NULL AND (decision IS NULL OR decision.decided >= received)")

    def mark(day: Column, received: int, decided: int) -> Column:
        return F.struct(F.trunc(day, "quarter").alias("quarter_start"), F.lit(received).alias("in"), F.lit(decided).alias("out"))

    marks = F.array(mark(F.col("received"), 1, 0), mark(F.col("decision.decided"), 0, 1))
    steps = known.select(KIND, F.inline(marks)).where("quarter_start IS NOT NULL").groupBy(KIND, "quarter_start").agg(F.sum("in").alias("in"), F.sum("out").alias("out"))
    first, last = steps.agg(F.min("quarter_start"), F.max("quarter_start")).first()
    quarters = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 3 MONTHS"))
    every = steps.select(KIND).distinct().select(KIND, F.explode(quarters), F.lit(0), F.lit(0))
    counts = steps.union(every).groupBy(KIND, "quarter_start").agg(F.sum("in").alias("n_received"), F.sum("out").alias("n_decided"))
    so_far = Window.partitionBy(KIND).orderBy("quarter_start")
    return counts.withColumn("n_open", F.sum(F.col("n_received") - F.col("n_decided")).over(so_far))


def rows_with_loads(apps: DataFrame, loads: DataFrame) -> DataFrame:
    """``apps`` with the ``load_id`` that each row came with, null before the first load.

    A load lasts until the next one starts. Rows meet the loads of their own day,
    and the one that was running when the day began.
    """
    starts = loads.groupBy("started_at").agg(F.max("load_id").alias("load_id"))
    last_day = F.greatest(*[F.lit(df.agg(F.max(F.to_date(c))).first()[0]) for df, c in ((apps, "loaded_at"), (loads, "started_at"))])
    ends = F.lead("started_at").over(Window.orderBy("started_at"))
    days = F.sequence(F.to_date("started_at"), F.coalesce(F.to_date("ended_at"), last_day))
    running = starts.withColumn("ended_at", ends).withColumn("day", F.explode(days))
    within = (F.col("loaded_at") >= F.col("started_at")) & (
        F.col("ended_at").isNull() | (F.col("loaded_at") < F.col("ended_at"))
    )
    dated = apps.withColumn("loaded_day", F.to_date("loaded_at"))
    joined = dated.join(running, (F.col("loaded_day") == F.col("day")) & within, "left")
    return joined.select(*apps.columns, "load_id")


def late_loads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of each extract load, and how many came over 30 days after they were received.

    The late rows are written as a table, each with its load and delay in days.
    """
    loads = read_table(spark, tables_dir, EXTRACT_LOADS)
    placed = rows_with_loads(read_table(spark, tables_dir, APPLICATIONS), loads)
    delayed = placed.withColumn("delay_days", F.datediff(F.to_date("loaded_at"), dmy_date("RECEIVEDDATE")))
    late = F.col("delay_days") > LATE_AFTER_DAYS
    publish_table(delayed.where(late), out_dir or job_dir(spark, "late_loads"))
    totals = delayed.groupBy("load_id").agg(
        F.count("*").alias("n_rows"), F.count_if(late).alias("n_late"), F.max("delay_days").alias("max_delay_days")
    )
    return loads.select("load_id", "extract_name").join(totals, "load_id", "full").select(
        "load_id",
        "extract_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_late", F.lit(0)).alias("n_late"),
        "max_delay_days",
    )


def distinctive_words_by_type(spark: SparkSession, tables_dir: str, n: int = TOP_WORDS) -> DataFrame:
    """The words that set each application type apart, by the log-likelihood ratio of their use."""
    apps = read_table(spark, tables_dir, APPLICATIONS).select(KIND, TEXT)
    sizes = apps.groupBy(KIND).agg(F.count("*").alias("of_type"))
    sizes = sizes.crossJoin(F.broadcast(apps.agg(F.count("*").alias("total"))))  # one row
    used = apps.select(KIND, F.explode(F.array_distinct(words_of(TEXT))).alias("word"))
    counts = used.groupBy(KIND, "word").agg(F.count("*").alias("n"))
    words = counts.groupBy("word").agg(F.sum("n").alias("using"))
    table = counts.join(words, "word").join(sizes, F.equal_null(counts[KIND], sizes[KIND])).drop(sizes[KIND])

    def cell(seen: Column, row: Column, column: Column) -> Column:
        ratio = seen.cast("double") * F.col("total") / (row.cast("double") * column)
        return F.when(seen > 0, seen * F.ln(ratio)).otherwise(0.0)

    seen, of_type, using, total = (F.col(c) for c in ("n", "of_type", "using", "total"))
    score = 2 * (
        cell(seen, of_type, using)
        + cell(of_type - seen, of_type, total - using)
        + cell(using - seen, total - of_type, using)
        + cell(total - of_type - using + seen, total - of_type, total - using)
    )
    best = Window.partitionBy(KIND).orderBy(F.desc("score"), "word")
    ranked = table.where(seen * total > using * of_type).withColumn("score", score)
    return ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        KIND, "rank", "word", "n", "score"
    )


def application_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every record with the time for which it held, written as a table."""
    apps = read_table(spark, tables_dir, APPLICATIONS).dropDuplicates(["record_id", "loaded_at"])
    versions = Window.partitionBy("record_id").orderBy("loaded_at")
    until = F.lead("loaded_at").over(versions)
    history = apps.select(
        "record_id",
        F.row_number().over(versions).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
        *[c for c in apps.columns if c not in ("record_id", "loaded_at")],
    )
    return publish_table(history, out_dir or job_dir(spark, "application_history"))


def site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier applications within 100 metres of each application, and the refused ones among them.

    Applications are added up per place and day, then each place meets those in its
    own and the eight cells around it in a grid as wide as the radius. Places are
    whole decimetres, so the limit is exact.
    """
    radius = SITE_RADIUS * 10
    place = ("x", "y", "received")
    located = _current(spark, tables_dir, "LOCATION", "RECEIVEDDATE", "DECISION").select(
        "record_id",
        F.round(F.col("LOCATION.EASTING") * 10).try_cast("long").alias("x"),
        F.round(F.col("LOCATION.NORTHING") * 10).try_cast("long").alias("y"),
        dmy_date("RECEIVEDDATE").alias("received"),
        (F.col("DECISION") == "Refused").alias("refused"),
    ).dropna(subset=place)
    sites = located.groupBy(*place).agg(F.count("*").alias("n"), F.count_if("refused").alias("n_refused"))
    cell = [F.floor(F.col(c) / radius) for c in ("x", "y")]
    earlier = sites.select(
        *[F.col(c).alias(f"old_{c}") for c in place], "n", "n_refused", cell[0].alias("cx"), cell[1].alias("cy")
    )
    near = sites.select(*place, cell[0].alias("cx"), cell[1].alias("cy"))
    for c in ("cx", "cy"):
        near = near.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    dx, dy = F.col("x") - F.col("old_x"), F.col("y") - F.col("old_y")
    pairs = near.join(earlier, ["cx", "cy"]).where((F.col("old_received") < F.col("received")) & (dx * dx + dy * dy <= radius**2))
    found = pairs.groupBy(*place).agg(F.sum("n").alias("n_earlier"), F.sum("n_refused").alias("n_refused"))
    return located.select("record_id", *place).join(found, list(place), "left").select(
        "record_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_earlier", "n_refused")]
    )


def _plain_name(name: str) -> str | None:
    """``name`` without accents, case and surplus white space; null when it is blank."""
    if not name.strip():
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    """Names as they compare; Spark has no function that takes letters and accents apart."""
    return names.map(_plain_name)


def resolved_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case officers and agents with their spellings merged: the most frequent one, and the rows of all."""
    people = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("name")) for c in (OFFICER, AGENT)])
    values = read_table(spark, tables_dir, APPLICATIONS).select(F.inline(people)).where("name <> ''")
    spellings = values.groupBy("field", "name").agg(F.count("*").alias("n"))
    plain = spellings.withColumn("plain", plain_names("name")).where("plain IS NOT NULL")
    return plain.groupBy("field", "plain").agg(
        F.min_by("name", F.struct(-F.col("n"), "name")).alias("name"),
        F.count("*").alias("n_spellings"),
        F.sum("n").alias("n"),
    ).drop("plain")


def extract_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the raw extracts against those of the table: missing ones and changed fields."""
    fields = sorted(APPLICATION_FIELDS)
    lines = extract_candidates(read_table(spark, tables_dir, APPLICATION_LINES), fields)
    newest = latest_by_key(lines, ["RECORDID"], ["extract_date", "file_name", "line_no"])
    extracted = newest.select(F.col("RECORDID").alias("record_id"), F.struct(*fields).alias("extracted"))
    loaded = _current(spark, tables_dir, *fields).select("record_id", F.struct(*fields).alias("loaded"))
    differing = [
        F.when(~F.equal_null(F.col("extracted")[c], F.col("loaded")[c]), F.lit(c)) for c in fields
    ]
    both = F.col("extracted").isNotNull() & F.col("loaded").isNotNull()
    compared = extracted.join(loaded, "record_id", "full").withColumn(
        "changed_fields", F.when(both, F.array_compact(F.array(*differing)))
    )
    outcome = (
        F.when(F.col("loaded").isNull(), "extract_only")
        .when(F.col("extracted").isNull(), "table_only")
        .when(F.size("changed_fields") > 0, "changed")
        .otherwise("same")
    )
    return compared.select("record_id", outcome.alias("outcome"), "changed_fields")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_CURRENT = (
    "(SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1)"
)
_RECEIVED = duckdb_dmy_date("RECEIVEDDATE")
_DECIDED = duckdb_dmy_date("DECISIONDATE")

AGENT_TREND_BY_YEAR_SQL = f"""
WITH counts AS (
  SELECT AGENT, CAST(year({_RECEIVED}) AS INTEGER) AS received_year, count(*) AS n
  FROM applications WHERE AGENT <> '' GROUP BY ALL)
SELECT a.AGENT, a.received_year, a.n,
       CASE WHEN a.received_year IS NOT NULL THEN a.n - coalesce(b.n, 0) END AS change
FROM counts a LEFT JOIN counts b ON a.AGENT = b.AGENT AND a.received_year = b.received_year + 1
"""

OFFICER_WORKLOAD_BY_WARD_SQL = (
    "SELECT CASEOFFICER, WARD, count(*) AS n FROM applications WHERE CASEOFFICER <> '' GROUP BY ALL"
)

CONSULTATION_OVERLAP_SQL = f"""
SELECT WARD, CAST(day AS DATE) AS day, count(*) AS n_open
FROM (SELECT WARD, unnest(generate_series({duckdb_dmy_date(START)}, {duckdb_dmy_date(END)}, INTERVAL 1 DAY)) AS day
      FROM {_CURRENT})
GROUP BY ALL
"""

DECISION_TIMES_SQL = f"""
SELECT APPLICATIONTYPE, CAST(year({_DECIDED}) AS INTEGER) AS decision_year, count(*) AS n,
       avg({_DECIDED} - {_RECEIVED}) AS mean_days, CAST(median({_DECIDED} - {_RECEIVED}) AS DOUBLE) AS median_days
FROM {_CURRENT} JOIN decision_dates USING (record_id)
WHERE DECISION <> '' AND {_DECIDED} IS NOT NULL AND {_RECEIVED} IS NOT NULL
GROUP BY ALL
"""

DECISION_OUTCOMES_BY_TYPE_AND_YEAR_SQL = f"""
SELECT APPLICATIONTYPE, CAST(year({_DECIDED}) AS INTEGER) AS decision_year, count(*) AS n_decided,
       count(*) FILTER (DECISION IN ('Approved', 'Approved with Conditions')) AS n_approved,
       count(*) FILTER (DECISION = 'Refused') AS n_refused, n_approved / n_decided AS approval_rate
FROM {_CURRENT} LEFT JOIN decision_dates USING (record_id)
WHERE DECISION <> ''
GROUP BY ALL
"""

CASELOAD_BY_QUARTER_SQL = f"""
WITH known AS (
  SELECT APPLICATIONTYPE, {_RECEIVED} AS received, CASE WHEN DECISION <> '' THEN {_DECIDED} END AS decided
  FROM {_CURRENT} LEFT JOIN decision_dates USING (record_id)
  WHERE STATUS NOT IN ('Withdrawn', 'Invalid') AND received IS NOT NULL
    AND (coalesce(DECISION, '') = '' OR coalesce(decided >= received, false))),
quarters AS (
  SELECT CAST(unnest(generate_series(date_trunc('quarter', min(received)),
         date_trunc('quarter', greatest(max(received), max(decided))), INTERVAL 3 MONTHS)) AS DATE) AS quarter_start FROM known)
SELECT APPLICATIONTYPE, quarter_start, count(*) FILTER (date_trunc('quarter', received) = quarter_start) AS n_received,
       count(*) FILTER (date_trunc('quarter', decided) = quarter_start) AS n_decided,
       count(*) FILTER (received < quarter_start + INTERVAL 3 MONTHS
                        AND coalesce(decided >= quarter_start + INTERVAL 3 MONTHS, true)) AS n_open
FROM known, quarters GROUP BY ALL
"""

LATE_LOADS_SQL = f"""
WITH starts AS (SELECT started_at, max(load_id) AS load_id FROM extract_loads GROUP BY started_at),
placed AS (
  SELECT load_id, CAST(loaded_at AS DATE) - {_RECEIVED} AS delay
  FROM applications ASOF LEFT JOIN starts ON loaded_at >= started_at),
totals AS (
  SELECT load_id, count(*) AS n_rows, count(*) FILTER (delay > 30) AS n_late, max(delay) AS max_delay
  FROM placed GROUP BY load_id)
SELECT coalesce(l.load_id, t.load_id) AS load_id, extract_name, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_late, 0) AS n_late, CAST(max_delay AS INTEGER) AS max_delay_days
FROM extract_loads l FULL JOIN totals t ON l.load_id = t.load_id
"""

APPLICATION_HISTORY_SQL = """
SELECT record_id, CAST(row_number() OVER versions AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER versions AS valid_to, valid_to IS NULL AS is_current,
       * EXCLUDE (record_id, loaded_at)
FROM (SELECT DISTINCT * FROM applications)
WINDOW versions AS (PARTITION BY record_id ORDER BY loaded_at)
"""

SITE_HISTORY_SQL = f"""
WITH located AS (
  SELECT record_id, CAST(round(LOCATION.EASTING * 10) AS BIGINT) AS x,
         CAST(round(LOCATION.NORTHING * 10) AS BIGINT) AS y, {_RECEIVED} AS received, DECISION
  FROM {_CURRENT} WHERE x IS NOT NULL AND y IS NOT NULL AND received IS NOT NULL)
SELECT a.record_id, count(b.record_id) AS n_earlier, count(*) FILTER (b.DECISION = 'Refused') AS n_refused
FROM located a LEFT JOIN located b
  ON b.received < a.received AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1000000
GROUP BY a.record_id
"""
