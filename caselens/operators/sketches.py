"""Bounded-memory estimates: distinct counts and heavy hitters.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
  keeps a fixed-size sketch (2^14 registers by default, about 0.8% relative
  standard error), merged in one final step. Repeated rows cannot change the
  estimate, and stored sketches can be merged later (``hll_union_agg``).
* Heavy hitters use frequent-items sketches (``approx_top_k``): each task keeps
  a bounded number of counters, which are merged in one final step. A key holding
  a third of all rows is just one counter per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.operators.profile import COUNT, non_empty
from caselens.operators.words import WORD, word_tokens


# log2 of the number of HyperLogLog registers: 14 gives about 0.8% relative
# standard error, so a 5% bound holds with a wide margin.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: the estimated number of distinct non-missing values of ``col``."""
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    return non_empty(df.select(col), col).agg(F.hll_sketch_estimate(sketch).cast("double").alias("_n"))


def approx_distinct_words(df: DataFrame, col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: the estimated vocabulary size of the words of ``col``."""
    sketch = F.hll_sketch_agg(F.col(WORD), lg_k)
    return word_tokens(df, col).agg(F.hll_sketch_estimate(sketch).cast("double").alias("_n"))


def heavy_hitters(values: DataFrame, value_col: str, n: int, relative_error: float = 0.0005) -> DataFrame:
    """The ``n`` most frequent values of a one-column DataFrame, approximately.

    Returns ``value_col, n`` ordered by estimated count descending, then value.
    Each estimate is within ``relative_error`` times the total of the exact
    count: a sketch of m counters is off by at most 3.5 / m of it.
    """
    tracked = int(3.5 / relative_error) + 1
    limits = F.lit(max(int(n), 1)), F.lit(max(tracked, int(n)))
    top = values.agg(F.call_function("approx_top_k", F.col(value_col), *limits).alias("_top"))
    found = top.select(F.inline("_top")).select(F.col("item").alias(value_col), F.col("count").alias(COUNT))
    return found.orderBy(F.col(COUNT).desc(), F.col(value_col).asc()).limit(max(int(n), 0))


def approx_top_values(df: DataFrame, col: str, n: int, relative_error: float = 0.0005) -> DataFrame:
    """Approximate top ``n`` non-missing values of ``col`` with their counts."""
    return heavy_hitters(non_empty(df.select(col), col), col, n, relative_error)


def approx_top_words(df: DataFrame, col: str, n: int, relative_error: float = 0.0005) -> DataFrame:
    """Approximate top ``n`` words of the texts in ``col`` with their counts."""
    return heavy_hitters(word_tokens(df, col), WORD, n, relative_error)
