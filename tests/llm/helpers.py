"""Small tables for the tests of the text operators."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, path):
    """A ``documents`` table of (doc_id, text, lang, source), stored under ``path``; returns that folder."""
    rows = [(*r, len(r[1]) if r[1] is not None else None) for r in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)
