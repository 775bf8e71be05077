"""Rendezvous sharding on invented records."""

import zlib
from collections import Counter

from helpers import documents
from pyspark.sql import functions as F

from caselens.llm.sharding import assign_shards, document_shards, winning_shard


def test_every_document_has_one_slot_and_growth_moves_only_into_the_new_shard(spark, tmp_path):
    texts = ["", None, "a", "ä€", "same", "same", "x" * 50_000]
    rows = [(i, texts[i % 7], "en", "s") for i in range(2000)] + [(None, "no key", None, None), (5, "same key", None, None), (5, "same key", None, None)]
    result = document_shards(spark, documents(spark, rows, tmp_path)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in result) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows
    )
    for shard in range(16):
        slots = sorted(r.slot for r in result if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 80
    moved = [r for r in result if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {16} and 60 < len(moved) < 190
    assert len({r.shard for r in result if r.doc_id == 5}) == 1


def test_weights_set_the_shares(spark):
    shares = spark.range(30_000).groupBy(winning_shard(["id"], [1.0, 2.0, 3.0]).alias("s")).count().collect()
    for row in shares:
        assert abs(row["count"] / 30_000 - (row.s + 1) / 6) < 0.02


def test_empty_tables_and_clashing_names(spark, tmp_path):
    assert document_shards(spark, documents(spark, [], tmp_path)).count() == 0
    clash = spark.range(10).withColumns({"shard": F.lit("old"), "slot": F.lit(-1)})
    clash.write.parquet(str(tmp_path / "clash"))
    out = assign_shards(spark.read.parquet(str(tmp_path / "clash")), ["id"], [1.0])
    assert sorted((r.shard, r.slot) for r in out.collect()) == [(0, i) for i in range(10)]
