"""A Merkle manifest of a dataset: one digest for all records, and a proof for each.

Within a group of records, leaves follow one another by key; every eight digests
in a row are hashed to one, level by level, until one is left. The groups' digests
are hashed in the same way to the root. A record's proof is all that stands beside
its path to the root.

Digests are sent forward in time: nodes are labelled in the order in which they can
be computed, a priority queue ordered by label holds what is under way, and each
node takes its children's digests from its front. The same sweep in reverse order
delivers to every node the part of the proof above it. Spark's sorted shuffle is the
part of the queue that lies outside memory: it brings together the 4096 leaves of a
subtree, and their tops, one in 4096, are the leaves of the next sweep.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.llm.storage import written
from caselens.operators.ordering import LINE_NO, number_rows

FAN_OUT = 8
LEVELS = 4  # levels of the tree that one task computes at once

ABOVE = "subroot string, root string, suffix array<string>"
PROVEN = "leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its UTF-8 byte count, a colon and its text, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def climb(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest at the top of a subtree, and the children's digests of each node by its label (level, index)."""
    if not levels:
        return digests[0], {}
    queue = [(1, i // FAN_OUT, i, digest) for i, digest in enumerate(digests)]  # in order, so a heap already
    children: dict[tuple[int, int], list[str]] = {}
    while True:
        level, index = label = queue[0][:2]
        children[label] = []
        while queue and queue[0][:2] == label:
            children[label].append(heappop(queue)[3])
        digest = sha256("".join(children[label]))
        if level == levels:
            return digest, children
        heappush(queue, (level + 1, index // FAN_OUT, index, digest))


def descend(children: dict[tuple[int, int], list[str]], levels: int, suffix: tuple[str, ...]) -> list[tuple[str, ...]]:
    """For each leaf of a subtree, what stands left and right of its path on every level, up to and with ``suffix``."""
    queue, leaves = [(-levels, 0, suffix)], []
    while queue:
        level, index, above = heappop(queue)  # negative levels: the highest first, then from left to right
        if not level:
            leaves.append(above)
            continue
        run = children[-level, index]
        for i in range(len(run)):
            heappush(queue, (level + 1, index * FAN_OUT + i, ("".join(run[:i]), "".join(run[i + 1 :]), *above)))
    return leaves


def fold(digest: str, proof: tuple[str, ...]) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for left, right in zip(proof[::2], proof[1::2]):
        digest = sha256(left + digest + right)
    return digest


def top_of(key: tuple, nodes: pa.Table) -> pa.Table:
    """One subtree's top as a node of the next layer."""
    nodes = nodes.sort_by("index")
    size, levels = (nodes.column(c)[0].as_py() for c in ("size", "levels"))
    top, _ = climb(nodes.column("digest").to_pylist(), levels)
    return pa.table({"tree": [key[0].as_py()], "size": [-(-size // FAN_OUT**levels)], "index": [key[1].as_py()], "digest": [top]})


def suffixes(nodes: pa.Table, above: pa.Table) -> tuple[pa.Table, dict, list[tuple[str, ...]]]:
    """A subtree's nodes in order, what is known of their top, and each one's proof."""
    nodes, top = nodes.sort_by("index"), above.to_pylist()[0]
    levels = nodes.column("levels")[0].as_py()
    _, children = climb(nodes.column("digest").to_pylist(), levels)
    return nodes, top, descend(children, levels, tuple(top["suffix"]))


def hand_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The proofs of inner nodes, with the roots over them."""
    nodes, top, proofs = suffixes(nodes, above)
    roots = (pa.array([top[c]] * len(proofs), pa.string()) for c in ("subroot", "root"))
    columns = [*roots, pa.array([list(p) for p in proofs], pa.list_(pa.string()))]
    return pa.table([nodes.column("tree"), nodes.column("index"), *columns], names=["tree", "index", "subroot", "root", "suffix"])


def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The leaves with digests of their proofs, and the roots that follow from the digests presented."""
    nodes, top, proofs = suffixes(nodes, above)
    leaf = nodes.column("digest").to_pylist()
    columns = [
        leaf, [top["subroot"]] * len(leaf), [top["root"]] * len(leaf), [sha256("".join(p)) for p in proofs],
        [fold(digest, p) for digest, p in zip(nodes.column("presented").to_pylist(), proofs)],
    ]
    names = ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return pa.table([nodes.column("key"), *(pa.array(c, pa.string()) for c in columns)], names=names)


def in_subtrees(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes with their subtree and its levels, fewer where a tree ends sooner."""
    needed = sum((F.col("size") > FAN_OUT**k).cast("int") for k in range(levels))
    return nodes.withColumns({"subtree": F.floor(F.col("index") / FAN_OUT**levels), "levels": needed})


def layers_above(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """``leaves`` and all layers over them, up to one node for each tree."""
    layers = [in_subtrees(leaves, levels)]
    while len(layers) == 1 or layers[-1].where("size > 1").count():
        nodes = layers[-1].select("tree", "size", "index", "digest", "subtree", "levels")
        tops = nodes.groupBy("tree", "subtree").applyInArrow(top_of, "tree string, size long, index long, digest string")
        layers.append(in_subtrees(written(tops, "manifest-layer"), levels))
    return layers


def handed_down(nodes: DataFrame, above: DataFrame, deliver=hand_down, kind: str = f"tree string, index long, {ABOVE}") -> DataFrame:
    """Deliver to ``nodes`` what is known ``above`` them, subtree by subtree."""
    return nodes.groupBy("tree", "subtree").cogroup(above.groupBy("tree", "index")).applyInArrow(deliver, kind)


def indexed(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Nodes with their index from 0 and the number of nodes in their tree."""
    numbered = number_rows(nodes, order, ["tree"], "long", total="size")
    return numbered.withColumn("index", F.col(LINE_NO) - 1).drop(LINE_NO)


def prove_records(records: DataFrame, group: str, key: str, digest: Column, presented: Column | None = None,
                  levels: int = LEVELS) -> DataFrame:
    """Every record's place in the manifest of ``records``.

    Records are leaves in order of ``key`` within their ``group``; groups follow
    in order of their UTF-8 bytes. In both, null comes first; records with equal
    keys are in order of their digests. ``digest`` is the leaf, see
    :func:`record_digest`, and ``presented`` the digest of the record as someone
    holds it now, the same by default. Returns the key's column, leaf, subroot
    (of the group), root, proof_sha256, folded_root (from the presented digest
    and the proof) and verified, which tells whether that is the root. One task
    computes ``levels`` levels of a tree at once.
    Other columns are left out; an empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    marked = records.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), (digest if presented is None else presented).alias("presented"))
    layers = layers_above(indexed(marked, [F.col("key"), F.col("digest")]), levels)
    groups = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    group_layers = layers_above(indexed(groups, [F.col("name")]), levels)

    none = F.lit(None).cast("string").alias("subroot")
    above = group_layers[-1].select("tree", "index", none, F.col("digest").alias("root"), F.array().cast("array<string>").alias("suffix"))
    for layer in group_layers[-2::-1]:
        above = handed_down(layer, above)
    names = group_layers[0].select("index", "name", F.col("digest").alias("subroot"))
    above = names.join(above.drop("tree", "subroot"), "index").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("index"), "subroot", "root", "suffix"
    )
    for layer in layers[-2:0:-1]:
        above = handed_down(layer, above)
    kind = f"key {marked.schema['key'].dataType.simpleString()}, {PROVEN}"
    proven = handed_down(layers[0], above, prove, kind).withColumnRenamed("key", key)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
