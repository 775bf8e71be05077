"""Mixing invented sources to target weights."""

import re
from collections import defaultdict

import numpy as np
from helpers import documents
from pyspark.sql import functions as F

from caselens.llm.mixing import document_mix, mix_sources, permuted, taken_texts, word_count


def shared_out(sizes: dict) -> dict:
    """Targets by repeated sharing: fill sources that reach three times their size, share the rest again."""
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, targets, open_ = float(sum(sizes.values())), {}, dict(weights)
    while open_:
        each = left / sum(open_.values())
        full = [s for s, w in open_.items() if each * w > 3 * sizes[s]]
        if not full:
            return targets | {s: each * w for s, w in open_.items()}
        for s in full:
            targets[s] = 3.0 * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_sources_come_near_their_targets_and_reruns_agree(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(1500):
        source = [None, "a", "b", "b", "b", "b", "c", "tiny"][i % 8] if i % 80 == 7 or i % 8 < 7 else "b"
        rows.append((i, " ".join(["w"] * int(rng.integers(0, 600))), "en", source))
    rows += [(9000, None, "en", "a"), (9001, "", None, "only empty"), (9002, "one\ttwo\x0bthree x", None, "a")] * 2
    folder = documents(spark, rows, tmp_path)
    result = document_mix(spark, folder).collect()
    assert sorted(map(tuple, result)) == sorted(map(tuple, document_mix(spark, folder).collect()))
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = shared_out(sizes)
    assert len(result) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in result)
    by_target = {(sizes[s], round(t, 6)): s for s, t in targets.items()}
    taken = defaultdict(int)
    for r in result:
        taken[by_target[r.source_size, round(r.target, 6)]] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 256 + 0.01 * target


def test_texts_of_the_mix_have_the_words_taken(spark):
    texts = [" ".join(f"d{d}w{w}" for w in range(40 * d)) for d in range(12)]
    docs = spark.createDataFrame([(d, t, "s" if d % 2 else None) for d, t in enumerate(texts)], "doc_id long, text string, source string")
    mixed = mix_sources(docs.withColumn("size", word_count()), ["doc_id"])
    rows = mixed.withColumn("texts", taken_texts("text", "placements")).collect()
    slots = [(p.shard, p.slot) for r in rows for p in r.placements]
    assert len({s for s in slots}) == max(s for _, s in slots) + 1
    for r in rows:
        assert sum(len(t.split()) for t in r.texts) == sum(p.n_words for p in r.placements)
        assert all(t in r.text for t in r.texts)


def test_permutation_and_empty_table(spark, tmp_path):
    for n in (1, 2, 7, 1000):
        out = permuted(np.arange(n), np.full(n, n), np.full(n, -5))
        assert sorted(out) == list(range(n))
    assert document_mix(spark, documents(spark, [], tmp_path)).count() == 0
    assert mix_sources(spark.createDataFrame([(1, None, 0)], "id long, source string, size long"), ["id"]).first().placements == []


def test_taken_texts_of_many_rows(spark):
    """More rows than become Python objects at once, and none at all."""
    placement = "array<struct<epoch: long, shard: long, slot: long, first_word: long, n_words: long>>"
    rows = [(i, f" a{i}  b{i} c{i} ", [(0, 0, 0, 0, 1), (0, 0, 1, 1, 1), (1, 0, 2, 2, 1)] if i % 3 else []) for i in range(1000)]
    df = spark.createDataFrame(rows, f"i long, text string, placements {placement}").coalesce(1)
    found = {r.i: r.taken for r in df.select("i", taken_texts("text", "placements").alias("taken")).collect()}
    assert found == {i: [f"a{i}  b{i}", f"c{i}"] if i % 3 else [] for i in range(1000)}
    assert df.limit(0).select(taken_texts("text", "placements")).collect() == []
