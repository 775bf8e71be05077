"""Consultation-length operators over two day/month/year date columns.

A record's duration is end date minus start date in days, defined only when
both texts are valid dates (see :mod:`caselens.functions.dates`). Zero and
negative durations count. All operators are narrow projections or a single
global/grouped aggregate: the global mean sends one partial row per task to
one final task, so it does not shuffle the histogram the way a group-by-days
plan would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.dates import days_between, dmy_date, is_invalid_date_text, is_present
from caselens.operators.profile import COUNT, require_string_columns

DAYS = "days"
START = "PUBLICCONSULTATIONSTARTDATE"
END = "PUBLICCONSULTATIONENDDATE"


def normalize_dates(df: DataFrame, cols: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus each text column of ``cols`` parsed to a date.

    ``cols`` maps input text column -> output date column. Invalid texts
    become null; every row is kept.
    """
    require_string_columns(df, *cols)
    return df.select(*keep, *[dmy_date(src).alias(dst) for src, dst in cols.items()])


def complete_date_pairs(df: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Rows whose start and end texts are both non-null and non-empty, whatever the text."""
    require_string_columns(df, start, end)
    return df.where(is_present(start) & is_present(end))


def duration_days(df: DataFrame, start: str = START, end: str = END, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``days`` for rows where both texts are valid dates."""
    require_string_columns(df, start, end)
    # Only rows with both texts present can have a duration; this comparison
    # is pushed into the scan, the date parsing then runs on the survivors.
    present = df.where(is_present(start) & is_present(end))
    return present.select(*keep, days_between(start, end).alias(DAYS)).where(F.col(DAYS).isNotNull())


def duration_histogram(df: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Records per exact duration as ``days, n``, ordered by days."""
    return (
        duration_days(df, start, end)
        .groupBy(DAYS)
        .agg(F.count(F.lit(1)).alias(COUNT))
        .orderBy(DAYS)
    )


def mean_from_days(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean of a ``days`` column, overall or per ``by`` group.

    Columns: ``by``, ``total_days``, ``n``, ``mean_days_int`` (``div``:
    truncated toward zero, so -7 / 2 gives -3) and ``mean_days`` (exact
    quotient). With no durations the overall row has ``n = 0`` and nulls.
    Sums and counts are 64-bit.
    """
    return mean_of_totals(
        days.groupBy(*by).agg(F.sum(F.col(DAYS).cast("long")).alias("_total"), F.count(F.col(DAYS)).alias("_n")), by
    )


def mean_of_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same columns from sums of days (``_total``) and numbers of durations (``_n``)."""
    has = F.col("_n") > 0
    return totals.select(
        *by,
        F.when(has, F.col("_total")).alias("total_days"),
        F.col("_n").alias(COUNT),
        F.when(has, F.expr("_total div _n")).alias("mean_days_int"),
        F.when(has, F.col("_total").cast("double") / F.col("_n").cast("double")).alias("mean_days"),
    )


def mean_duration(df: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """One row: total_days, n, mean_days_int and mean_days over records with a duration.

    Rows without a duration carry a null ``days``, which ``sum`` and ``count``
    skip, so the dates are parsed once per row and no second filter is needed.
    """
    require_string_columns(df, start, end)
    present = df.where(is_present(start) & is_present(end))
    return mean_from_days(present.select(days_between(start, end).alias(DAYS)))


def mean_duration_by(df: DataFrame, by: Sequence[str | Column], start: str = START, end: str = END) -> DataFrame:
    """The mean duration per group; groups without a duration are absent.

    Columns: the group columns, ``n``, ``total_days``, ``mean_days_int`` and
    ``mean_days``.

    ``by`` may hold column names or named column expressions computed from the
    input rows (for example the start year).
    """
    names = [b if isinstance(b, str) else None for b in by]
    exprs = [F.col(b) if isinstance(b, str) else b for b in by]
    require_string_columns(df, start, end)
    present = df.where(is_present(start) & is_present(end))
    staged = present.select(*exprs, days_between(start, end).alias(DAYS))
    keys = [n if n is not None else staged.columns[i] for i, n in enumerate(names)]
    # Groups whose rows all lack a duration have n = 0; they are not part of the result.
    means = mean_from_days(staged, keys).where(F.col(COUNT) > 0)
    return means.select(*keys, COUNT, "total_days", "mean_days_int", "mean_days")


def strict_mean_duration(df: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """:func:`mean_duration`, but any present date text that is no date fails the job.

    Every row's two texts are checked in the same single pass that computes
    the durations -- including rows whose other date is missing -- and the
    first bad text a task meets raises an error naming it. The query then
    returns no rows, and anything built on it writes nothing.
    """
    require_string_columns(df, start, end)
    bad = is_invalid_date_text(start) | is_invalid_date_text(end)
    message = F.concat(
        F.lit("malformed consultation date text: start="),
        F.coalesce(F.concat(F.lit("'"), F.col(start), F.lit("'")), F.lit("null")),
        F.lit(", end="),
        F.coalesce(F.concat(F.lit("'"), F.col(end), F.lit("'")), F.lit("null")),
    )
    days = F.when(bad, F.raise_error(message).cast("int")).otherwise(days_between(start, end))
    checked = df.select(days.alias(DAYS))
    return mean_from_days(checked.where(F.col(DAYS).isNotNull()))


def invalid_date_texts(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per row and date column whose text is present but no date.

    Columns: ``keep``, ``date_column`` (the column name) and ``date_text``
    (the text unchanged). Both columns are checked in one pass over the rows.
    """
    require_string_columns(df, *cols)
    entries = F.array(*[F.struct(F.lit(c).alias("date_column"), F.col(c).alias("date_text")) for c in cols])
    # Only rows with at least one present text can contribute; that test is
    # pushed into the scan. explode + filter then stay in generated code.
    present = F.lit(False)
    for c in cols:
        present = present | is_present(c)
    exploded = df.where(present).select(*keep, F.explode(entries).alias("_e"))
    return exploded.where(is_invalid_date_text(F.col("_e.date_text"))).select(*keep, "_e.date_column", "_e.date_text")


def duration_quantiles(df: DataFrame, probabilities: Sequence[float], accuracy: int = 10000,
                       start: str = START, end: str = END) -> DataFrame:
    """Approximate duration quantiles, one column per probability.

    ``percentile_approx`` keeps a bounded-size summary per task and merges
    them; its rank error is at most ``1 / accuracy`` of the count.
    """
    require_string_columns(df, start, end)
    # Rows without a duration carry a null, which the percentile skips.
    days = df.where(is_present(start) & is_present(end)).select(days_between(start, end).alias(DAYS))
    q = F.percentile_approx(F.col(DAYS), list(probabilities), accuracy)
    return days.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("int") for i in range(len(probabilities))])
