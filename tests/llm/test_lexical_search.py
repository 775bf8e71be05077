"""Ranked search on invented texts, against a plain scorer that reads every text for every item."""

import math
import random
import re
from collections import Counter

from helpers import documents
from pyspark.sql import functions as F

from caselens.llm import lexical_search
from caselens.llm.lexical_search import benchmark_neighbours, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top=10):
    """(item_id, rank, doc_id, score) for rows of (id, text)."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    for item_id, text in items:
        scores = []
        for doc_id, found in counts:
            m = 10 + 90 * sum(found.values()) * n // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m))
                for t in set(terms_of(text)) if found[t]
            )
            if score:
                scores.append((-score, doc_id))
        yield from ((item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:top]))


def test_results_equal_a_plain_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUP_BLOCKS", 1)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Łódź", "naïve", "I", "x9", "ß", "𝒳y"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def sentence(n):
        return draw.choice([" ", "-", "_\n"]).join(draw.choices(words, weights, k=n))

    docs = [(i, sentence(draw.randint(1, 60))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, " ,;\t"), (603, "w5 " * 40_000), (604, docs[3][1]), (605, docs[3][1].upper())]
    items = [(i, sentence(draw.randint(1, 12))) for i in range(30)] + [(30, None), (31, "..."), (32, "unseen"), (33, docs[3][1])]
    folder = documents(spark, [(i, t, "en", "s") for i, t in docs], tmp_path)
    spark.createDataFrame(items, "item_id long, text string").repartition(3).write.parquet(f"{folder}/benchmark.parquet")
    expected = sorted(plain_search(docs, items))
    assert len(expected) > 250
    assert sorted(map(tuple, benchmark_neighbours(spark, folder).collect())) == expected
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 40)
    assert sorted(map(tuple, benchmark_neighbours(spark, folder).collect())) == expected


def test_ties_repeats_nulls_and_clashing_columns(spark):
    docs = spark.createDataFrame([(2, "a b"), (1, "a b"), (None, "a b"), (2, "a b"), (3, "c"), (4, "c"), (5, "d")], "doc_id long, text string")
    docs = docs.withColumns({"row": F.lit("x"), "score": F.lit(1), "block": F.lit(0)})
    items = spark.createDataFrame([(None, "a"), (7, "a"), (7, "a"), (8, "c")], "item_id long, text string").withColumn("rank", F.lit("r"))
    found = search(docs, items, top=3).collect()
    by_item = {key: [(r.rank, r.doc_id) for r in sorted(found, key=lambda r: r.rank) if r.item_id == key] for key in (None, 7, 8)}
    assert by_item[None] == by_item[7] == [(1, None), (2, 1), (3, 2)]
    assert by_item[8] == [(1, 3), (2, 4)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(none, item).count() == 0
    assert search(item.toDF("doc_id", "text"), item.where("false")).count() == 0
