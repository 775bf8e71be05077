"""Raw JSON Lines extracts: scanning lines into application records.

An extract is a set of JSON Lines files. As a table it is one row per line:
``file_name``, ``line_no`` (1-based) and ``line_text``. Every non-blank line is
one record; a line that is not exactly one JSON object is a corrupt record
whose fields are all null. Blank lines (empty or white space only) are not
records.

The scan is a single narrow projection per line -- no shuffle -- so it scales
with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions.json_lines import (
    RECORD_FIELDS,
    RECORD_ID_FIELD,
    field_long,
    field_text,
    is_json_object,
    mask_strings,
    parse_variant,
    rare_values,
    rejected_object,
    typed_variant,
)
from caselens.functions.text import is_blank

LINE_KEYS = ("file_name", "line_no")
LINE_TEXT = "line_text"

# Hidden column holding the parsed variant of a line between two projections.
_PARSED = "_parsed"
# Hidden column holding top-level values as written, on the few lines that need them.
_VALUES = "_values"
# Hidden column holding a variant for the merged schema, on the lines whose numbers need one.
_TYPED = "_typed"
HIDDEN = ("is_corrupt", _PARSED, _VALUES, _TYPED)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the JSON Lines files under ``path``: ``file_name, line_text``."""
    return spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias(LINE_TEXT))


def stream_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The same lines as a stream that follows the files arriving in ``folder``."""
    lines = spark.readStream.text(folder, lineSep="\n")
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias(LINE_TEXT))


def parsed_lines(lines: DataFrame, text: str = LINE_TEXT) -> DataFrame:
    """The non-blank lines, checked and parsed by :func:`checked_lines`."""
    return checked_lines(lines.where(~is_blank(F.col(text))), text)


def checked_lines(lines: DataFrame, text: str = LINE_TEXT) -> DataFrame:
    """Lines with their parsed variant and corrupt flag.

    Keeps every input column and adds ``_parsed`` (the variant, null for a
    corrupt line), ``_values`` and ``_typed`` (values as written and number
    types, on the lines where the variant does not keep them) and
    ``is_corrupt``. Each is computed once, in its own projection, and reused by
    every later column.
    """
    cols = lines.columns
    first = lines.select(*cols, parse_variant(text).alias(_PARSED), mask_strings(text).alias("_masked"))
    mended = first.select(*cols, _PARSED, "_masked", rejected_object(text, F.col(_PARSED)).alias("_mended"))
    staged = mended.select(*cols, F.coalesce(_PARSED, parse_variant("_mended")).alias(_PARSED), "_masked", "_mended")
    checked = staged.select(
        *cols, _PARSED, "_mended", is_json_object(text, F.col(_PARSED), F.col("_masked")).alias("_valid")
    )
    return checked.select(
        *cols,
        F.when(F.col("_valid"), F.col(_PARSED)).alias(_PARSED),
        F.when(F.col("_valid"), rare_values(text)).alias(_VALUES),
        F.when(F.col("_valid"), typed_variant(F.coalesce("_mended", text))).alias(_TYPED),
        (~F.col("_valid")).alias("is_corrupt"),
    )


def merged_shape() -> Column:
    """Aggregate: the merged shape of all lines from :func:`parsed_lines`."""
    return F.schema_of_variant_agg(F.coalesce(_TYPED, _PARSED))


def records_of(parsed: DataFrame, keys: Sequence[str] = LINE_KEYS, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Records from :func:`parsed_lines` output: keys, ``is_corrupt``, RECORDID and the fields."""
    v = F.col(_PARSED)
    return parsed.select(
        *keys,
        "is_corrupt",
        field_long(v, RECORD_ID_FIELD).alias(RECORD_ID_FIELD),
        *[field_text(v, name, F.col(_VALUES)).alias(name) for name in fields],
    )


def scan_lines(lines: DataFrame, keys: Sequence[str] = LINE_KEYS, text: str = LINE_TEXT) -> DataFrame:
    """One record per non-blank line, keyed by ``keys``, fields from its JSON object.

    Columns: the keys, ``is_corrupt``, ``RECORDID`` (a 64-bit JSON integer or
    null) and the six named application fields as text -- strings decoded,
    other JSON values as JSON text, absent keys and nulls as null. Corrupt
    lines have every field null.
    """
    return records_of(parsed_lines(lines.select(*keys, text), text), keys)


def corrupt_lines(lines: DataFrame, keys: Sequence[str] = LINE_KEYS, text: str = LINE_TEXT) -> DataFrame:
    """The non-blank lines that are not exactly one JSON object, unchanged."""
    return quarantine_of(parsed_lines(lines.select(*keys, text), text), keys, text)


def quarantine_of(parsed: DataFrame, keys: Sequence[str] = LINE_KEYS, text: str = LINE_TEXT) -> DataFrame:
    """The corrupt lines of :func:`parsed_lines` output, unchanged."""
    return parsed.where("is_corrupt").select(*keys, text)


def count_lines_by_file(lines: DataFrame, text: str = LINE_TEXT) -> DataFrame:
    """Per ``file_name``: all lines, record lines (non-blank) and corrupt records.

    Partial aggregation happens before the shuffle, so each task sends one row
    per file it saw.
    """
    blank = is_blank(F.col(text))
    checked = checked_lines(lines.select("file_name", text), text)
    flagged = checked.select("file_name", F.when(~blank, F.col("is_corrupt")).alias("is_corrupt"))
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("is_corrupt").alias("n_records"),
        F.count_if(F.coalesce("is_corrupt", F.lit(False))).alias("n_corrupt"),
    )


def extract_records(lines: DataFrame, text: str = LINE_TEXT) -> DataFrame:
    """The extract read as records: one row per non-blank line.

    Columns: ``is_corrupt`` and the named application fields (null on corrupt
    lines). Use this as the input of the record analyses.
    """
    return records_of(parsed_lines(lines.select(text), text), ())
