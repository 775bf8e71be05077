"""Benchmark items hidden in invented texts, whole, edited and absent."""

import random

import numpy as np
import pytest
from helpers import documents

from caselens.llm.decontamination import alignment, clean_documents, contaminated_documents, find_items


def plain_alignment(item, passage):
    best, table = 0, [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            near = table[i - 1][j - 1] + (1 if a == b else -1)
            table[i][j] = max(0, near, table[i - 1][j] - 1, table[i][j - 1] - 1)
            best = max(best, table[i][j])
    return best


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(2)
    for _ in range(200):
        item, passage = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 20))
        score, low, high = alignment(item, passage)
        assert score == plain_alignment(item, passage)
        if score:
            assert plain_alignment(item, passage[low : high + 1]) == score


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 60
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = {i: text(rng.randint(12, 50)) for i in range(30)}
    rows, expected = [], set()
    for doc in range(300):
        body = text(rng.randint(0, 300))
        if doc % 3:
            copy = list(items[doc % 30])
            for _ in range(len(copy) // 10 if doc % 3 == 2 else 0):
                copy[rng.randrange(len(copy))] = "edited"
            at = rng.randint(0, len(body))
            body[at:at] = copy
            expected.add((doc, doc % 30))
        rows.append((doc, " ".join(body).title(), None, None))
    rows += [(1000, None, None, None), (1001, "", None, None), (None, " ".join(items[3]), None, None)]
    folder = documents(spark, rows, tmp_path_factory.mktemp("leaks"))
    extra = [(99, None), (None, "no id of any kind here"), (98, "too short")]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + extra, "item_id long, text string")
    table.write.parquet(f"{folder}/benchmark.parquet")
    return folder, expected


def test_copies_and_edited_copies_are_found_and_nothing_else(spark, case):
    folder, expected = case
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(spark, folder).collect()}
    assert found == expected | {(None, 3)}


def test_clean_documents_keep_their_columns(spark, case, tmp_path):
    folder, expected = case
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    kept = clean_documents(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(300), 1000, 1001} - {d for d, _ in expected}
    assert clean_documents(docs.limit(0), items).count() == 0
    assert clean_documents(docs, items.limit(0)).count() == docs.count()


def test_every_passage_that_reaches_the_least_score_is_found(spark):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = {i: text(n) for i, n in enumerate([*range(3, 14), 20, 31, 40, 59])}
    rows, expected = [], {}
    for i, item in items.items():
        replaced = [[("new" if (k + 1) % step == 0 else w) for k, w in enumerate(item)] for step in (5, 6, 7)]
        inserted = [[x for k, w in enumerate(item) for x in ([w, "new"] if (k + 1) % step == 0 else [w])] for step in (3, 4)]
        for copy in [item, *replaced, *inserted, item[len(item) // 3 :]]:
            body = text(30) + copy + text(30)
            score = plain_alignment(item, body) / len(item)
            if score >= 0.6:
                expected[len(rows), i] = score
            rows.append((len(rows), " ".join(body)))
    texts = spark.createDataFrame(rows, "row_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    assert {(r.row_id, r.item): r.score for r in find_items(texts, table).collect()} == expected
