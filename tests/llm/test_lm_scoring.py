"""Language-model scores on invented texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from helpers import documents

from caselens.llm.lm_scoring import LEVELS, ByteModel, document_scores, learned_model, symbols, terms_of


def test_scores_against_plain_counts(spark, tmp_path):
    rng = random.Random(3)
    syllables = ["ka", "to", "mi", "ré", "sun", "ler"]
    vocabulary = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    texts = [" ".join(rng.choice(vocabulary[: rng.choice([20, 400])]) for _ in range(rng.randint(0, 300))) for _ in range(400)]
    texts += [None, "", "NEW words\tHere", "ka " * 30_000]
    rows = [(i, t.title() if t and i % 3 else t, None, None) for i, t in enumerate(texts)] + [(None, "ka", None, None), (0, texts[0], None, None)]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [None]
    counts = Counter(w for i, t, *_ in rows if not held(i) for w in tokens(t))
    total = sum(counts.values())
    expected = []
    for i, t, *_ in rows:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens(t))
        expected.append((i or -1, held(i), len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(base, 4)))
    result = document_scores(spark, documents(spark, rows, tmp_path)).collect()
    assert sorted((r.doc_id or -1, *r[1:5], round(r.base_score, 4)) for r in result) == sorted(expected)
    tested = [r for r in result if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in tested) > 1.1 * sum(r.base_score for r in tested)
    assert all(r.score < 0 for r in result)


def test_empty_table(spark, tmp_path):
    assert document_scores(spark, documents(spark, [], tmp_path)).count() == 0


def test_phrases_cover_the_texts():
    texts = ["one two  three\tfour " * 40, "", None, " lead and trail ", "é" * 50 + " end", "x"]
    column = pa.array(texts)
    coded, rows = symbols(column)
    terms = terms_of(column)
    ends = terms.places
    assert (terms.phrase_rows == rows[ends]).all() and (ends[1:] > ends[:-1]).all()
    assert [int(r) for r in rows[ends][coded[ends] == 256]] == list(range(len(texts)))
    assert all(coded[e] == 256 or (chr(coded[e]).isspace() and not chr(coded[e - 1]).isspace()) for e in ends)
    assert sorted(terms_of(pa.array(texts[::-1])).phrases) == sorted(terms.phrases)
    assert terms.phrases[terms.phrase_rows == 1] == terms.phrases[terms.phrase_rows == 2]


def test_texts_that_occur_elsewhere_score_apart(spark, tmp_path):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))
    vocabulary = [word() for _ in range(3000)]
    text = lambda: " ".join(rng.choice(vocabulary) for _ in range(200))
    single = [text() for _ in range(300)]
    learned = [i for i in range(1000, 1200) if zlib.crc32(str(i).encode()) % 5 != 1]
    new = [i for i in range(1000, 1200) if i not in learned]
    # Copies: one of each pair is learned from, the other is held out or learned from.
    pairs = [(a, b) for a, b in zip(new[:20], learned[:20])] + list(zip(learned[20:40], learned[40:60]))
    rows = [(i, t, None, None) for i, t in enumerate(single)]
    for a, b in pairs:
        rows += [(i, t, None, None) for t in [text()] for i in (a, b)]
    scores = {r.doc_id: r for r in document_scores(spark, documents(spark, rows, tmp_path)).collect()}
    copies = [a for a, _ in pairs] + [b for _, b in pairs[20:]]
    per_token = lambda i: scores[i].score / scores[i].n_tokens
    # Texts without a copy stay apart from these, also those that were learned from themselves.
    assert min(map(per_token, copies)) > max(map(per_token, range(300))) / 2


def test_mixer_learns_from_every_text(spark):
    """A few texts among many, and the copies of one, change the weights."""
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["barn", "wall", "porch", "roof", "gate"]) for _ in range(30)) for _ in range(600)]
    weights = lambda some: learned_model(spark.createDataFrame([(i, t) for i, t in enumerate(some)], "doc_id long, text string")).weights
    whole = weights(texts)
    assert (whole == weights(texts[::-1])).all()
    assert all((whole != weights(texts[:i] + [texts[i][::-1]] + texts[i + 1 :])).any() for i in (0, 300, 599))


def test_mixer_finds_the_best_weights():
    model = ByteModel(None, None, np.full((16, 4), 0.3))
    rng = np.random.default_rng(1)
    kinds = np.array([sum(int(b) << 4 * k for k, b in enumerate(bands)) for bands in rng.integers(0, 15, (3000, 4))])
    n = rng.integers(1, 9, len(kinds))
    values = LEVELS[np.stack([kinds >> 4 * k & 15 for k in (3, 2, 1, 0)])] / 16
    gates = np.digitize(np.abs(values[2] * 16), [1, 16, 48]) * 4 + np.digitize(np.abs(values[3] * 16), [1, 16, 48])
    model.fit_mixer(kinds, n)
    loss = lambda w: (n * np.logaddexp(0, -(w[gates].T * values).sum(axis=0))).sum() + ((w - 0.3) ** 2).sum() / 2
    for change in (0.02, -0.02):
        for k in range(4):
            assert loss(model.weights) < loss(model.weights + change * np.eye(4)[k])
