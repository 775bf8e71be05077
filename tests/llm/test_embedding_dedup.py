"""Near-duplicate vectors against a comparison of all pairs, on random vectors."""

import numpy as np
import pytest

from caselens.llm import embedding_dedup


@pytest.mark.parametrize("block", [1024, 50])
def test_links_and_groups_equal_those_of_all_pairs(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "GROUP_BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(150, 16))
    rows = [c * rng.uniform(0.5, 2) + rng.normal(size=16) * s for c in centres for s in (0, 0.15, 0.2)]
    rows += [centres[0] + rng.normal(size=16) * 0.05 for _ in range(120)] + [centres[1]] * 40
    table = [(i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16]
    table += [(1000 + i, v, None) for i, v in enumerate(odd)] + [(None, table[3][1], 1)]
    spark.createDataFrame(table, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    result = {r.vec_id: r for r in embedding_dedup.embedding_groups(spark, str(tmp_path)).collect()}
    known = np.array([v for _, v, _ in table[: len(rows)]] + [table[3][1]], dtype=np.float32).astype(float)
    known /= np.linalg.norm(known, axis=1, keepdims=True)
    linked = known @ known.T >= 0.95
    group = np.arange(len(known))
    for _ in range(len(known)):
        lower = np.where(linked, group, len(known)).min(axis=1)
        if (lower == group).all():
            break
        group = lower
    assert len(result) == len(table)
    for i in range(len(rows)):
        assert (result[i].n_links, result[i].component_id, result[i].kept) == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all((result[i].n_links, result[i].component_id, result[i].kept) == (0, i, True) for i in range(1000, 1006))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_dedup.embedding_groups(spark, str(tmp_path)).count() == 0


def test_groups_linked_less_closely_than_inside_are_one(spark):
    rng = np.random.default_rng(3)
    rows, pairs = [], 12
    for _ in range(pairs):
        centre, aside = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        for turn in (0, 0.26):  # cosine of about 0.967 between the halves
            rows += [np.cos(turn) * centre + np.sin(turn) * aside + rng.normal(size=64) * 0.003 for _ in range(15)]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    found = embedding_dedup.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
    assert {r.n_links for r in found} == {29}
    assert len({(r.vec_id // 30, r.root) for r in found}) == len({r.root for r in found}) == pairs


def test_audit_sees_missing_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(6)
    hot = rng.normal(size=64)
    rows = [(hot + rng.normal(size=64) * 0.01, 0) for _ in range(600)]
    for i in range(100):
        pair = rng.normal(size=64)
        rows += [(pair, 600 + 2 * i), (pair + rng.normal(size=64) * 0.1, 601 + 2 * i)]
    table = [(i, [float(x) for x in v], group) for i, (v, group) in enumerate(rows)]
    nodes = spark.createDataFrame(table, "node long, vector array<double>, component long")
    recall, missing = embedding_dedup.audited(nodes, 0)
    assert recall == 0
    assert {tuple(sorted(m)) for m in missing} == {(600 + 2 * i, 601 + 2 * i) for i in range(100)}
