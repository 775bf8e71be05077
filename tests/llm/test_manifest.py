"""Merkle manifests of invented records, against a plain tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from caselens.llm.manifest import prove_records, record_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root over ``leaves`` and, for each leaf, (left, right) siblings level by level."""
    proofs, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at // 8 * 8
            proofs[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 8])))
            places[i] = at // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(rows):
    """(key, leaf, subroot, root, proof_sha256, folded_root) for rows of (key, group, leaf, presented)."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees, out = {}, []
    for group in groups:
        members = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0], r[2]))
        trees[group] = members, *plain_tree([r[2] for r in members])
    root, above = plain_tree([trees[g][1] for g in groups])
    for group, path in zip(groups, above):
        members, subroot, proofs = trees[group]
        for (key, _, leaf, presented), proof in zip(members, proofs):
            folded = presented
            for left, right in proof + path:
                folded = sha(left + folded + right)
            out.append((key, leaf, subroot, root, sha("".join(a + b for a, b in proof + path)), folded))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 8, "en": 700, "de": 9, "é": 64, "f": 65, **{f"g{i}": 1 for i in range(12)}}
    rows = [(key * 3 % n, g, sha(f"{g}{key}"), sha(f"{g}{key if key % 5 else 'changed'}")) for g, n in sizes.items() for key in range(n)]
    rows.append((0, None, sha("same key"), sha("same key")))
    df = spark.createDataFrame(rows, "id long, lang string, leaf string, now string").repartition(5)
    found = prove_records(df, "lang", "id", F.col("leaf"), F.col("now"), levels).collect()
    assert sorted(tuple(r)[:6] for r in found) == plain_manifest(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert {r.verified for r in found} == {True, False}


def test_record_digest_tells_null_from_text_and_counts_bytes(spark):
    df = spark.createDataFrame([(1, "é", None), (2, None, "-"), (3, "", "x" * 300_000)], "a long, b string, c string")
    got = [r[0] for r in df.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("1:12:é-"), sha("1:2-1:-"), sha("1:30:300000:" + "x" * 300_000)]


def test_clashing_columns_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (None, "b")], "tree long, root string").withColumn("digest", F.lit("x"))
    found = prove_records(df, "root", "tree", record_digest(F.col("tree"))).collect()
    assert sorted((r.tree is None, r.tree, r.verified) for r in found) == [(False, 1, True), (False, 2, True), (True, None, True)]
    assert prove_records(df.where("false"), "root", "tree", F.col("digest")).count() == 0
