"""Day/month/year date texts as Spark column expressions.

Planning extracts carry dates as free text meant to be ``dd/MM/yyyy``. A text
is a date only when it is exactly one or two ASCII digits, a slash, one or two
ASCII digits, a slash and four ASCII digits, and names a real calendar day.
Everything else -- blanks, padding, ISO form, two-digit years, time suffixes,
31 April -- is "no date".

The check is a regular expression gate followed by one cast of the parts in ISO
order, so it runs inside whole-stage codegen, never raises under ANSI mode and does
not depend on the session's date-parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a day/month/year text: day and month of one or two digits, a
# four-digit year, nothing before or after. ``\z`` (not ``$``) so that a
# trailing line break does not slip through. Year 0000 is excluded: the civil
# calendar has no year 0 (and Python clients cannot hold such a date).
DMY_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

# The same rule written for DuckDB, for the reference SQL of each query.
DMY_SHAPE_DUCKDB = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
DMY_PATTERN_DUCKDB = "%d/%m/%Y"


def duckdb_dmy_date(col: str) -> str:
    """The same rule as DuckDB SQL, for the reference SQL that tests compare with."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{DMY_SHAPE_DUCKDB}') AND NOT ends_with({col}, '/0000') "
        f"THEN CAST(try_strptime({col}, '{DMY_PATTERN_DUCKDB}') AS DATE) END"
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dmy_date(c: Column | str) -> Column:
    """The date a day/month/year text names, or null when it is no date."""
    text = _col(c)
    iso = F.array_join(F.reverse(F.split(text, "/")), "-")
    return F.when(text.rlike(DMY_SHAPE), iso.try_cast("date"))


def iso_date_text(c: Column | str) -> Column:
    """Day/month/year text rewritten as zero-padded ``yyyy-MM-dd``, or null."""
    return F.date_format(dmy_date(c), "yyyy-MM-dd")


def is_present(c: Column | str) -> Column:
    """True when a text is neither null nor the empty string (never null).

    Written as ``IS NOT NULL AND <> ''`` so that, used as a filter, both
    parts are pushed into the Parquet scan.
    """
    text = _col(c)
    return text.isNotNull() & (text != "")


def is_invalid_date_text(c: Column | str) -> Column:
    """True when a text is present (non-null, non-empty) but is no date."""
    text = _col(c)
    return is_present(text) & dmy_date(text).isNull()


def days_between(start: Column | str, end: Column | str) -> Column:
    """End minus start in days for two day/month/year texts; null unless both are dates."""
    return F.datediff(dmy_date(end), dmy_date(start))
