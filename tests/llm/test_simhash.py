"""SimHash groups against a comparison of all pairs, on invented texts."""

import random

import xxhash
from helpers import documents
from pyspark.sql import functions as F

from caselens.llm import simhash


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in low.translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def plain_groups(prints: dict[int, int], most: int) -> dict[int, int]:
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= most and smallest[i] > smallest[j]:
                    smallest[i], changed = smallest[j], True
    return smallest


def test_groups_equal_those_of_all_pairs(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = ["", None, " \t", "ÄÖ one", "One TWO three", "one two\nthree"]
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(3, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base).upper())
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    result = simhash.document_duplicates(spark, documents(spark, rows, tmp_path)).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {r.doc_id: r.fingerprint for r in result} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in result} == plain_groups(prints, 4)


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 10)
    rng = random.Random(6)
    prints = {rng.getrandbits(63) for _ in range(40)}
    centre = rng.getrandbits(63)
    prints |= {centre ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(150)}
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    found = simhash.near_duplicate_groups(df).collect()
    expected = plain_groups({p: p for p in prints}, 4)
    assert {r.print: r.root for r in found} == expected


def test_empty_table_and_repeated_rows(spark, tmp_path):
    assert simhash.document_duplicates(spark, documents(spark, [], tmp_path / "a")).count() == 0
    rows = [(None, "a b c d e", None, None)] * 2 + [(7, "a b c d e", None, None)] * 2
    out = simhash.document_duplicates(spark, documents(spark, rows, tmp_path / "b"))
    assert [r.component_id for r in out.orderBy(F.col("doc_id")).collect()] == [7] * 4
