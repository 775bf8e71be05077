"""Readers: the record table, raw JSON Lines extracts, and schema inference."""
