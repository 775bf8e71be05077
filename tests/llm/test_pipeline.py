"""The corpus pipeline on made-up documents whose fate is known beforehand."""

import random
from collections import Counter

from helpers import documents

import corpus_pipeline

LETTERS = {"en": "aeionstrh", "de": "äüzkwgfpb"}


def text(draw, lang, words=60):
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 7))) for _ in range(words))


def made_up(draw, label):
    """Documents that stay, and others that go: copies, benchmark passages and texts without letters."""
    stay = [(i, text(draw, "en" if i % 2 else "de"), ("en" if i % 2 else "de") if label else None, f"s{i % 3}") for i in range(120)]
    items = [(i, text(draw, "en", 20)) for i in range(3)]
    copies = [(200 + i, stay[i][1], *stay[i][2:]) for i in range(15)] + [(230, stay[3][1].upper(), *stay[3][2:])]
    leaks = [(300 + i, f"{text(draw, 'en', 15)} {item} {text(draw, 'en', 15)}", None, "s1") for i, item in items]
    return stay, copies + leaks, items


def test_what_goes_and_what_stays(spark, tmp_path):
    for label in (True, False):
        stay, gone, items = made_up(random.Random(4), label)
        blank = [(400, None, None, "s0"), (401, "", None, None), (402, "12 34", None, "s2")] if label else []
        folder = documents(spark, [*stay, *gone, *blank], tmp_path / str(label))
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        found = corpus_pipeline.run(spark, folder).collect()
        taken = Counter()
        texts = {r[0]: r[1] for r in stay}
        for r in found:
            assert r.text in texts[r.doc_id]
            taken[r.doc_id] += len(r.text.split())
        # The mix takes as many words as there are, and none more than three times.
        assert sum(taken.values()) in range(60 * 120 - 400, 60 * 120 + 401)
        assert max(taken.values()) <= 180 and len(taken) > 80
        for shard in {r.shard for r in found}:
            slots = sorted(r.slot for r in found if r.shard == shard)
            assert slots == list(range(len(slots)))
