"""Numbering rows in a global order without pulling them into one task.

A report needs ``line_no`` 1..N in report order. A window with no partition
key would move every row to a single task (and a window per report would move
a whole report to one task); instead the rows are range-sorted across tasks,
the sorted result is checkpointed (so the partitioning is fixed and
recomputation cannot reshuffle it), each partition's size is counted per
group, and the running total of those sizes -- one row per partition and
group -- is joined back as the offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.sources.tables import shared_dir

LINE_NO = "line_no"


def number_rows(df: DataFrame, order: list[Column], groups: Sequence[str] = (), kind: str = "int",
                total: str | None = None) -> DataFrame:
    """``df`` plus ``line_no`` (from 1 within each group, of type ``kind``) following ``order``.

    ``total`` names a further column, the number of rows in the group.
    Rows with equal ``order`` keep an arbitrary but fixed order.
    """
    shared_dir(df.sparkSession)
    group_cols = [F.col(g) for g in groups]
    sorted_df = (
        df.orderBy(*group_cols, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Per partition and group: its size and its first row id. After a range
    # sort a group spans consecutive partitions, so the running size total
    # over earlier partitions of the same group is the group-local offset.
    bounds = sorted_df.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    all_sizes = [F.sum("_size").over(Window.partitionBy(*group_cols)).alias(total)] if total else []
    offsets = bounds.select(
        "_pid", *groups, "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"), *all_sizes
    )
    numbered = sorted_df.join(offsets, ["_pid", *groups])
    line_no = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return numbered.select(*[F.col(c) for c in df.columns], *([total] if total else []), line_no.cast(kind).alias(LINE_NO))
