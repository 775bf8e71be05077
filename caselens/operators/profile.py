"""Profiling operators: counts, distinct values, frequency ranking, fill rates.

Values compare as exact strings: no trimming, case folding or Unicode
normalisation, so ``"Officer A"``, ``"officer a"`` and ``" "`` are three
values. Only null and the zero-length string are missing.

Every grouping here is a hash aggregate with a partial (map-side) step, so a
key that holds a third of all rows is pre-counted inside each task and
crosses the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.functions.dates import is_present
from caselens.functions.text import BLANK_SHAPE, is_blank_not_empty

COUNT = "n"


def require_string_columns(df: DataFrame, *names: str) -> None:
    """Fail up front, naming the column, when a column is missing or not text."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in names:
        if name not in fields:
            raise ValueError(f"column {name!r} is missing; available: {sorted(fields)}")
        if not isinstance(fields[name], T.StringType):
            raise TypeError(f"column {name!r} must be a string column, not {fields[name].simpleString()}")


def record_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: every row counts, repeats and blank records included."""
    return df.agg(F.count(F.lit(1)).alias(COUNT))


def non_empty(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every named text column is neither null nor the empty string.

    Only zero-length text is dropped; white space stays a value. The predicate
    is a plain comparison, so it is pushed into the Parquet scan.
    """
    require_string_columns(df, *cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.where(cond)


def non_empty_values(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``keep`` plus ``col`` and drop rows whose ``col`` is missing."""
    require_string_columns(df, col)
    return non_empty(df.select(*keep, col), col)


def distinct_values(df: DataFrame, col: str, ordered: bool = True) -> DataFrame:
    """The distinct non-missing values of ``col``, in code-point order when ``ordered``."""
    require_string_columns(df, col)
    out = non_empty(df.select(col), col).distinct()
    return out.orderBy(F.col(col).asc()) if ordered else out


def value_counts(df: DataFrame, col: str, ordered: bool = True) -> DataFrame:
    """Rows per distinct non-missing value of ``col`` as ``col, n``.

    Ordered by ``n`` descending, then value ascending by code point.
    """
    require_string_columns(df, col)
    out = non_empty(df.select(col), col).groupBy(col).agg(F.count(F.lit(1)).alias(COUNT))
    return out.orderBy(F.col(COUNT).desc(), F.col(col).asc()) if ordered else out


def top_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """The first ``n`` rows of :func:`value_counts`; ties at the cut are not extended.

    A negative ``n`` acts as 0. Sort plus limit plans as a per-task top-N
    followed by one merge of at most ``n`` rows per task
    (``TakeOrderedAndProject``), never a global sort of all values.
    """
    return value_counts(df, col).limit(max(int(n), 0))


def field_fill_profile(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per field: nulls, empty strings, white-space-only texts and other values.

    A single pass computes all four counts for every field (one aggregate with
    4 x len(fields) conditional counts), then ``stack`` turns them into one
    row per field.
    """
    require_string_columns(df, *fields)
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f)
        aggs += [
            F.count_if(c.isNull()).alias(f"_null{i}"),
            F.count_if(c == "").alias(f"_empty{i}"),
            F.count_if(is_blank_not_empty(c)).alias(f"_blank{i}"),
            F.count_if(is_present(c) & ~c.rlike(BLANK_SHAPE)).alias(f"_value{i}"),
        ]
    wide = df.select(*fields).agg(*aggs)
    args = ", ".join(
        f"'{f}', _null{i}, _empty{i}, _blank{i}, _value{i}" for i, f in enumerate(fields)
    )
    return wide.selectExpr(
        f"stack({len(fields)}, {args}) AS (field, n_null, n_empty, n_blank, n_value)"
    )


def duplicate_rows(df: DataFrame, ident: Sequence[str], row_key: Sequence[str] | None = None) -> DataFrame:
    """Rows delivered more than once as identical rows, with their number of copies.

    Copies are rows equal in every column, nulls equal to nulls. The result has
    one row per repeated row, identified by ``ident``, plus ``copies``.

    By default the rows are grouped on every column, which is exact for any
    table. When the table guarantees that rows equal in ``row_key`` are equal
    in every column, pass it: the shuffle then carries only those columns
    instead of whole rows (long texts included). Either way the partial
    aggregate collapses copies inside each task before the shuffle.
    """
    cols = list(row_key) if row_key else df.columns
    missing = [c for c in ident if c not in cols]
    if missing:
        raise ValueError(f"identifying columns {missing} must be part of the grouping columns")
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1).select(*ident, "copies")
