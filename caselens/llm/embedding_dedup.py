"""Near-duplicate vectors by NN-descent.

Equal vectors are taken together first. A neighbour graph starts from vectors that
fall close together in several random orders, and improves by comparing the
neighbours of each vector with one another, until a round finds no new link. Every
link that a comparison finds joins two groups, whether or not the lists of
neighbours have room for it. Further searches start from new orders and keep apart
lists for neighbours inside and outside of a vector's group, so that a dense group
does not fill them, until a search joins no more groups. Then an audit compares
random vectors with all others; if links are missing, the search goes on. In the
end each group is compared as a whole, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.arrays import whole_runs
from caselens.llm.components import connected_components
from caselens.llm.storage import written
from caselens.sources.tables import read_table

LEAST_COSINE = 0.95
NEIGHBOURS = 10
USEFUL_COSINE = 0.7  # neighbours farther away than this lead to no near duplicate
ORDERS = 4
ORDER_BLOCK = 256
GROUP_BLOCK = 1024
AUDIT_BLOCK = 1024  # vectors compared with all others at a time
AUDITED = 100  # vectors with links, outside of large groups, that an audit needs
MOST_AUDITS = 8  # blocks that an audit compares at most, whatever the number of vectors
LARGE_GROUP = 100  # links of a vector in a large group
LEAST_RECALL = 0.99
OUTSIDE, INSIDE, JOIN = 0, 1, 2  # a neighbour in another group or the same one; two groups that a link joins
EDGES = "a long, b long, cosine double, kind long"


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors scaled to length one, in double precision; shorter ones are filled up apart from all others."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=1))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray, kind: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (a, b, cosine, kind.astype(np.int64))], names=["a", "b", "cosine", "kind"])


def joins(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Each group with the smallest one that the links between places ``a`` and ``b`` lead to."""
    low, before = groups.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
    moved = low < groups
    pairs = np.unique(np.stack([groups[moved], low[moved]]), axis=1)
    return edges(*pairs, np.ones(pairs.shape[1]), np.full(pairs.shape[1], JOIN))


def nearest_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector, its nearest ones among those sorted close to it, and the groups that they join."""
    for batch in batches:
        for start in range(0, batch.num_rows, ORDER_BLOCK):
            block = batch.slice(start, ORDER_BLOCK)
            ids, groups, rows = block.column("node").to_numpy(), block.column("component").to_numpy(), unit_rows(block.column("vector"))
            cosine = rows @ rows.T
            np.fill_diagonal(cosine, -2)
            inside = groups[:, None] == groups
            yield joins(groups, *np.nonzero(np.triu(cosine >= LEAST_COSINE) & ~inside))
            for kind, own in ((OUTSIDE, ~inside), (INSIDE, inside)):
                k = min(NEIGHBOURS, len(ids) - 1)
                if k > 0 and own.any():
                    value = np.where(own, cosine, -2)
                    near = np.argpartition(-value, k - 1, axis=1)[:, :k]
                    value = np.take_along_axis(value, near, axis=1)
                    row, place = np.nonzero(value >= USEFUL_COSINE)
                    yield edges(ids[row], ids[near[row, place]], value[row, place], np.full(len(row), kind))


def neighbours_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each vector with one another."""
    for table in whole_runs(batches, ["centre"]):
        centre, ids, groups = (table.column(c).to_numpy() for c in ("centre", "node", "component"))
        rows = unit_rows(table.column("vector"))
        first, step, linked = np.arange(len(ids)), 0, [np.empty((2, 0), dtype=np.int64)]
        while len(first):
            step += 1
            first = first[first + step < len(ids)]
            first = first[centre[first] == centre[first + step]]
            for part in np.array_split(first, len(first) // 20_000 + 1):
                cosine = np.einsum("ij,ij->i", rows[part], rows[part + step])
                near = (cosine >= USEFUL_COSINE) & (ids[part] != ids[part + step])
                left, right, cosine = part[near], part[near] + step, cosine[near]
                inside = groups[left] == groups[right]
                kind = np.where(inside, INSIDE, OUTSIDE)
                a, b = ids[left], ids[right]
                yield edges(np.concatenate([a, b]), np.concatenate([b, a]), np.tile(cosine, 2), np.tile(kind, 2))
                new = (cosine >= LEAST_COSINE) & ~inside
                linked.append(np.stack([left[new], right[new]]))
        yield joins(groups, *np.concatenate(linked, axis=1))


def nearest(found: DataFrame) -> DataFrame:
    """The best ``NEIGHBOURS`` of each vector inside and outside of its group, and all joins of groups."""
    best = Window.partitionBy("a", "kind").orderBy(F.desc("cosine"), "b")
    once = found.groupBy("a", "b", "kind").agg(F.max("cosine").alias("cosine")).select("a", "b", "cosine", "kind")
    return once.withColumn("_rank", F.row_number().over(best)).where((F.col("_rank") <= NEIGHBOURS) | (F.col("kind") == JOIN)).drop("_rank")


def searched(nodes: DataFrame, first_order: int) -> DataFrame:
    """Pairs of groups (a, b) joined by links that a search from ``ORDERS`` random orders finds."""
    found = None
    columns = ["node", "vector", "component"]
    for order in range(first_order, first_order + ORDERS):

        def marked(batches: Iterator[pa.RecordBatch], order=order) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = unit_rows(batch.column("vector"))
                planes = np.random.default_rng(order).normal(size=(4096, 24))[: rows.shape[1]]
                code = ((rows[:, : len(planes)] @ planes) > 0) @ (1 << np.arange(24))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code)], names=[*batch.schema.names, "code"])

        schema = f"node long, vector {nodes.schema['vector'].dataType.simpleString()}, component long, code long"
        coded = nodes.select(*columns).mapInArrow(marked, schema)
        near = coded.repartitionByRange("code", "node").sortWithinPartitions("code", "node").mapInArrow(nearest_in_order, EDGES)
        found = near if found is None else found.union(near)
    graph = written(nearest(found), "neighbours")
    links = -1
    while (now := graph.where((F.col("cosine") >= LEAST_COSINE) & (F.col("kind") != JOIN)).count()) > links:
        links = now
        # Around each vector stand its neighbours and those that count it as one.
        lists = graph.where(F.col("kind") != JOIN)
        reverse = lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "kind")
        around = nearest(reverse).union(lists).select(F.col("a").alias("centre"), F.col("b").alias("node")).distinct()
        around = around.join(nodes.select(*columns), "node").repartition("centre").sortWithinPartitions("centre")
        graph = written(nearest(graph.union(around.mapInArrow(neighbours_joined, EDGES))), "neighbours")
    return graph.where(F.col("kind") == JOIN).select("a", "b")


def links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors linked to each one, between two blocks of a group or within one."""
    for table in whole_runs(batches, ["component", "low", "high"], rows=1):
        keys = np.stack([table.column(c).to_numpy() for c in ("component", "low", "high")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, table.num_rows]):
            part = table.slice(start, stop - start)
            low, high, own = (part.column(c).to_numpy() for c in ("low", "high", "block"))
            ids, copies, rows = part.column("node").to_numpy(), part.column("copies").to_numpy(), unit_rows(part.column("vector"))
            left, right = own == low, own == high
            linked = rows[left] @ rows[right].T >= LEAST_COSINE
            if low[0] == high[0]:
                np.fill_diagonal(linked, False)
                columns = [ids, linked @ copies]
            else:
                columns = [np.concatenate([ids[left], ids[right]]), np.concatenate([linked @ copies[right], copies[left] @ linked])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "links"])


def counted_links(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``node`` and ``links``: vectors at least ``LEAST_COSINE`` near, over the whole of each group."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"))
    dealt = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.join(nodes, "node").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    key = ["component", "low", "high"]
    dealt = dealt.select(*key, "block", "node", "copies", "vector").repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInArrow(links_in_groups, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def audited(nodes: DataFrame, seed: int) -> tuple[float, set[tuple[int, int]]]:
    """Mean share of a random vector's links that lie in its group, and the pairs of groups that the others join.

    Random vectors are compared with all others until ``AUDITED`` of them have
    links and lie outside of large groups, or ``MOST_AUDITS`` blocks are through.
    If none of those 8192 lacks a link, fewer than 4 in 10,000 of all vectors do,
    with 95% confidence (3 / 8192). Vectors in large groups have a mean of their
    own; the lower one counts.
    """
    parts = max(1, -(-nodes.count() // AUDIT_BLOCK))
    shares: dict[bool, list[float]] = {False: [], True: []}
    missing = set()
    for part in range(min(parts, MOST_AUDITS)):
        drawn = nodes.where(F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(parts)) == part)
        sample = drawn.select("node", "component", "vector").toArrow()
        if not sample.num_rows:
            continue
        ids, groups, rows = sample.column("node").to_numpy(), sample.column("component").to_numpy(), unit_rows(sample.column("vector"))

        def compare(batches: Iterator[pa.RecordBatch], ids=ids, groups=groups, rows=rows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, GROUP_BLOCK):
                    block = batch.slice(start, GROUP_BLOCK)
                    other = unit_rows(block.column("vector"))
                    width = min(rows.shape[1], other.shape[1])
                    linked = rows[:, :width] @ other[:, :width].T >= LEAST_COSINE
                    one, two = np.nonzero(linked & (ids[:, None] != block.column("node").to_numpy()))
                    pairs, n = np.unique(np.stack([one, block.column("component").to_numpy()[two]]), axis=1, return_counts=True)
                    columns = [ids[pairs[0]], groups[pairs[0]], pairs[1], n]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "a", "b", "n"])

        found = nodes.select("node", "component", "vector").mapInArrow(compare, "node long, a long, b long, n long")
        links: dict[int, list[int]] = {}
        for row in found.groupBy("node", "a", "b").agg(F.sum("n").alias("n")).collect():
            counts = links.setdefault(row.node, [0, 0])
            counts[row.a == row.b] += row.n
            if row.a != row.b:
                missing.add((row.a, row.b))
        for outside, inside in links.values():
            shares[outside + inside > LARGE_GROUP].append(inside / (outside + inside))
        if len(shares[False]) >= AUDITED:
            break
    return min((sum(s) / len(s) for s in shares.values() if s), default=1.0), missing


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Every row of ``vectors`` (with ``embedding``), its ``n_links`` and its group's ``root``.

    Vectors that are null, empty or zero, or have null or non-finite components,
    link with nothing and have no root. Other columns are kept; columns named
    n_links, root or row_id are replaced.
    """
    spark = vectors.sparkSession
    rows = vectors.drop("n_links", "root").withColumn("row_id", F.monotonically_increasing_id())
    rows = written(rows, "vectors")
    same = rows.where(usable(F.col("embedding"))).groupBy(F.col("embedding").alias("vector"))
    nodes = written(same.agg(F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    groups = nodes.select("node", F.col("node").alias("component"))
    search, recall = 0, 0.0
    while recall < LEAST_RECALL:
        grouped = written(nodes.join(groups, "node"), "grouped-vectors")
        new = searched(grouped, search * ORDERS)
        if new.isEmpty():
            recall, missing = audited(grouped, search)
            new = spark.createDataFrame(list(missing), "a long, b long")
            if not missing:
                break
        # Every turn but the last joins groups, so the search comes to an end.
        stars = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(new))
        groups = nodes.select("node").join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        groups = written(groups, "groups")
        search += 1
    links = counted_links(nodes, groups)
    summary = nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root")
    )
    joined = rows.join(summary, F.col("embedding") == F.col("vector"), "left").drop("vector")
    return joined.withColumn("n_links", F.coalesce("n_links", F.lit(0)))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector; the one with the group's smallest vec_id is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")).drop("embedding")
    smallest = found.where("root IS NOT NULL").groupBy(F.col("root").alias("r")).agg(F.min("vec_id").alias("smallest"))
    joined = found.join(smallest, F.col("root") == F.col("r"), "left")
    group = F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return joined.select("vec_id", "n_links", group.alias("component_id"), group.eqNullSafe(F.col("vec_id")).alias("kept"))
