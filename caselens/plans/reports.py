"""The six text reports, for one record set or for many at once.

Each report is a DataFrame of ``line_no, line`` (plus the group columns when
several record sets are reported together):

========  =====================================================
report    lines
========  =====================================================
schema    the merged schema as an indented tree, from ``root``
count     the number of records, in decimal digits
officers  each distinct case officer, in code-point order
agents    ``[count]<TAB>agent`` for the top N agents
words     ``[count]<TAB>word`` for every word, most frequent first
mean      ``<truncated mean> [<exact mean, 6 decimals>]`` or ``null [null]``
========  =====================================================

Full reports come from tallies: how often each officer, agent and word occurs,
gathered in one pass. Tallies add up, so those of single files serve any number
of record sets (say, the runs of a request batch) that share files.

Writing replaces earlier output without deleting it: each write publishes a new version,
``<out>/table/version=<stamp>`` (the lines as Parquet, numbered) and
``<out>/text/version=<stamp>/report=<name>/`` (UTF-8 text, every line
newline-terminated, part files in line order), and moves older versions into a
folder ``_earlier``, which Spark's readers skip. The lines are computed once,
by the table write, and the text is written from that table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.operators.durations import DAYS, mean_duration, mean_of_totals
from caselens.operators.ordering import LINE_NO, number_rows
from caselens.operators.profile import COUNT, non_empty, record_count, value_counts
from caselens.operators.words import WORD, word_counts
from caselens.functions.dates import days_between
from caselens.functions.text import words_of
from caselens.sources.extract import merged_shape, records_of
from caselens.sources.schema import schema_from_shape, tree_lines
from caselens.sources.tables import newest_complete, set_aside_earlier

REPORTS = ("schema", "count", "officers", "agents", "words", "mean")

OFFICER = "CASEOFFICER"
AGENT = "AGENT"
TEXT = "CASETEXT"
START = "PUBLICCONSULTATIONSTARTDATE"
END = "PUBLICCONSULTATIONENDDATE"

# Report line layout for the agents and words reports: count, a tab, the name.
COUNTED_LINE = "[%d]\t%s"


def officer_lines(officers: DataFrame) -> DataFrame:
    """Report lines from distinct officer values (column ``CASEOFFICER``)."""
    numbered = number_rows(officers.select(OFFICER), [F.col(OFFICER).asc()])
    return numbered.select(LINE_NO, F.col(OFFICER).alias("line"))


def top_agent_lines(counts: DataFrame, n: int) -> DataFrame:
    """Report lines for the top ``n`` of per-agent counts (``AGENT, n``), for any ``n``."""
    numbered = number_rows(counts.select(AGENT, COUNT), [F.col(COUNT).desc(), F.col(AGENT).asc()])
    top = numbered.where(F.col(LINE_NO) <= int(n))
    return top.select(LINE_NO, F.format_string(COUNTED_LINE, F.col(COUNT), F.col(AGENT)).alias("line"))


def word_lines(counts: DataFrame) -> DataFrame:
    """Report lines from per-word counts (``word, n``), most frequent first."""
    numbered = number_rows(counts, [F.col(COUNT).desc(), F.col(WORD).asc()])
    return numbered.select(LINE_NO, F.format_string(COUNTED_LINE, F.col(COUNT), F.col(WORD)).alias("line"))


def count_report(records: DataFrame) -> DataFrame:
    """One line: the number of records in decimal digits."""
    return record_count(records).select(F.lit(1).alias(LINE_NO), F.col(COUNT).cast("string").alias("line"))


def officer_report(records: DataFrame) -> DataFrame:
    """One line per distinct case officer, in code-point order."""
    return officer_lines(non_empty(records.select(OFFICER), OFFICER).distinct())


def top_agents_report(records: DataFrame, n: int) -> DataFrame:
    """``[count]<TAB>agent`` lines for the top agents, ranked from 1."""
    return top_agent_lines(value_counts(records, AGENT, ordered=False), n)


def word_count_report(records: DataFrame) -> DataFrame:
    """``[count]<TAB>word`` for every word, by count descending then word."""
    return word_lines(word_counts(records, TEXT, ordered=False))


def mean_line(mean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The mean report line from :func:`mean_of_totals` rows.

    The exact mean is the decimal quotient total/n rounded half away from
    zero to six places (decimal arithmetic, not a double), so the printed
    digits are exact.
    """
    exact = F.col("total_days").cast("decimal(38,0)") / F.col(COUNT).cast("decimal(38,0)")
    text = F.format_string("%d [%s]", F.col("mean_days_int"), exact.cast("decimal(38,6)").cast("string"))
    return mean.select(
        *keys,
        F.lit(1).alias(LINE_NO),
        F.when(F.coalesce(F.col(COUNT), F.lit(0)) > 0, text).otherwise(F.lit("null [null]")).alias("line"),
    )


def mean_report(records: DataFrame) -> DataFrame:
    """One line: the truncated and the exact mean consultation length."""
    return mean_line(mean_duration(records))


def merged_schemas(parsed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, shape, bad``: the merged shape of parsed lines, and 1 if any of them is corrupt."""
    return parsed.groupBy(*keys).agg(merged_shape().alias("shape"), F.max(F.col("is_corrupt").cast("int")).alias("bad"))


def schema_report(spark: SparkSession, shapes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The schema tree of each row of :func:`merged_schemas`.

    Each distinct schema is drawn once on the driver, however many record sets share it.
    """
    shapes = shapes.checkpoint(eager=True)
    drawn = [
        (shape, bad, i + 1, line)
        for shape, bad in shapes.select("shape", "bad").distinct().collect()
        for i, line in enumerate(tree_lines(schema_from_shape(spark, shape, bad == 1)))
    ]
    trees = spark.createDataFrame(drawn, f"_shape string, _bad int, {LINE_NO} int, line string")
    same = F.col("shape").eqNullSafe(F.col("_shape")) & F.col("bad").eqNullSafe(F.col("_bad"))
    return shapes.join(trees, same).select(*keys, LINE_NO, "line")


def tallied(entries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add up the entries of :func:`record_entries`, or tallies of parts of the records."""
    sums = [F.sum(c).alias(c) for c in (COUNT, "_total", "_n")]
    return entries.groupBy(*keys, "report", "value").agg(*sums)


def record_entries(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """What each record adds to the reports: ``keys, report, value, n, _total, _n``.

    One entry for its officer, its agent and each of its words, and one under
    ``count`` for the record itself with its consultation length.
    """
    def entry(report: str, values: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), values.alias("values"))

    found = F.array(
        entry("count", F.array(F.lit("records"))),
        entry("officers", F.array(OFFICER)),
        entry("agents", F.array(AGENT)),
        entry("words", words_of(TEXT)),
    )
    lists = records.select(*keys, days_between(START, END).cast("long").alias(DAYS), F.inline(found))
    days = F.when(F.col("report") == "count", F.col(DAYS))
    entries = lists.select(*keys, "report", days.alias(DAYS), F.explode("values").alias("value"))
    return entries.where("value <> ''").select(
        *keys, "report", "value",
        F.lit(1).cast("long").alias(COUNT),
        F.col(DAYS).alias("_total"), F.col(DAYS).isNotNull().cast("long").alias("_n"),
    )


def no_records(sets: DataFrame) -> DataFrame:
    """An entry without a record for each row of ``sets``, so that an empty set has its count and mean lines."""
    zero, missing = F.lit(0).cast("long"), F.lit(None).cast("long")
    return sets.select(
        "*", F.lit("count").alias("report"), F.lit("records").alias("value"), zero.alias(COUNT), missing.alias("_total"), zero.alias("_n")
    )


def tally_lines(tallies: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """All report lines but the schema's, as ``keys, report, line_no, line``, from :func:`tallied` rows.

    The lines of all lists are numbered in one go. Agents are listed to the last one.
    """
    rank = F.when(F.col("report") == "officers", 0).otherwise(F.col(COUNT))
    numbered = number_rows(tallies, [rank.desc(), F.col("value").asc()], [*keys, "report"])
    line = (
        F.when(F.col("report") == "count", F.col(COUNT).cast("string"))
        .when(F.col("report") == "officers", F.col("value"))
        .otherwise(F.format_string(COUNTED_LINE, F.col(COUNT), F.col("value")))
    )
    totals = numbered.where(F.col("report") == "count")
    mean = mean_line(mean_of_totals(totals, keys), keys).select(*keys, F.lit("mean").alias("report"), LINE_NO, "line")
    return numbered.select(*keys, "report", LINE_NO, line.alias("line")).unionByName(mean)


def all_reports(spark: SparkSession, parsed: DataFrame, n: int) -> DataFrame:
    """The six reports over the lines of ``parsed`` as ``report, line_no, line``."""
    entries = record_entries(records_of(parsed, ())).unionByName(no_records(spark.range(1).select()))
    lines = tally_lines(tallied(entries)).where((F.col("report") != "agents") | (F.col(LINE_NO) <= n))
    schema = schema_report(spark, merged_schemas(parsed))
    return schema.select(F.lit("schema").alias("report"), LINE_NO, "line").unionByName(lines)


# ---------------------------------------------------------------- writing


def new_version() -> str:
    """A version stamp that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_lines(lines: DataFrame, folder: str, version: str | None = None) -> str:
    """Write ``line`` in ``line_no`` order as a new version under ``folder``.

    Returns the version folder. Earlier versions are set aside.
    """
    version = version or new_version()
    target = f"{folder.rstrip('/')}/version={version}"
    lines.orderBy(LINE_NO).select("line").write.mode("errorifexists").text(target)
    set_aside_earlier(lines.sparkSession, folder, version)
    return target


def publish_reports(stacked: DataFrame, folder: str, by: Sequence[str] = ("report",),
                    names: Sequence[str] = REPORTS) -> DataFrame:
    """Publish report lines as a new version: a Parquet table, then text per ``by`` value.

    The lines are computed once, by the job writing
    ``<folder>/table/version=<stamp>`` (Parquet, line numbers included). The
    text reports are then written from that table to
    ``<folder>/text/version=<stamp>/<by>=<value>/...``: rows are
    range-partitioned on ``(*by, line_no)`` and sorted within tasks, so each
    report folder's part files, read in name order, give its lines in order.
    Returns the written table.
    """
    version = new_version()
    root = folder.rstrip("/")
    stacked.write.mode("errorifexists").parquet(f"{root}/table/version={version}")
    table = stacked.sparkSession.read.parquet(f"{root}/table/version={version}")
    keys = [F.col(c) for c in by]
    ordered = table.repartitionByRange(*keys, F.col(LINE_NO)).sortWithinPartitions(*keys, F.col(LINE_NO))
    text = f"{root}/text/version={version}"
    ordered.select(*by, "line").write.mode("errorifexists").partitionBy(*by).text(text)
    _add_empty_reports(table, text, by, names)
    for kind in ("table", "text"):
        set_aside_earlier(table.sparkSession, f"{root}/{kind}", version)
    return table


def _add_empty_reports(table: DataFrame, folder: str, by: Sequence[str], names: Sequence[str]) -> None:
    """An empty file for each report of ``names`` without lines, which a partitioned write leaves out.

    Every set has a line in its count report, so the sets are those of the table.
    """
    sets = [c for c in by if c != "report"]
    present = table.groupBy(*sets).agg(F.collect_set("report").alias("present"))
    absent = present.select(*sets, F.explode(F.array_except(F.lit(list(names)), "present")).alias("report"))
    jvm = table.sparkSession.sparkContext._jvm
    conf = table.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for row in absent.toLocalIterator():
        path = jvm.org.apache.hadoop.fs.Path("/".join([folder, *[f"{c}={row[c]}" for c in by], "part-00000.txt"]))
        path.getFileSystem(conf).create(path).close()


def current_reports(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest report lines under ``folder`` that were written to their end, or None."""
    newest = newest_complete(spark, f"{folder.rstrip('/')}/table/version=*")
    return spark.read.parquet(newest) if newest else None
