"""Removal of repeated passages against a plain count of all windows, on invented texts."""

import hashlib
import random
from collections import Counter

import pytest
from helpers import documents

from caselens.llm import suffix_dedup


def plain_result(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p : p + 200] for d in data for p in range(len(d) - 199))
    for d in data:
        gone = [False] * len(d)
        for p in range(len(d) - 199):
            if seen[d[p : p + 200]] > 1:
                gone[p : p + 200] = [True] * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("crowd", [5_000, 3])
def test_removed_bytes_equal_those_of_all_windows(spark, tmp_path, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(n) for n in (150, 175, 199, 200, 201, 260, 900, 3000)]
    texts = [None, "", text(199), "x" * 1000, "ab" * 400, text(300) * 2, passages[6], passages[6]]
    for _ in range(120):
        parts = [text(rng.randint(0, 400))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            at = rng.randint(0, len(passage) // 2)
            parts += [rng.choice([passage, passage[at:], passage[: at + 200]]), text(rng.randint(0, 300))]
        texts.append("".join(parts))
    result = suffix_dedup.document_repeats(spark, documents(spark, [(i, t, None, None) for i, t in enumerate(texts)], tmp_path))
    found = {r.doc_id: tuple(r)[1:] for r in result.collect()}
    assert found == dict(enumerate(plain_result(texts)))


def test_empty_table(spark, tmp_path):
    assert suffix_dedup.document_repeats(spark, documents(spark, [], tmp_path)).count() == 0
