"""One-pass approximate statistics with bounded memory.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``),
  which merge map-side, so a term present in most documents still sends
  one small sketch per task. Small sets are held as exact coupon lists,
  so small counts come out exact.
* Frequent items use Misra-Gries summaries (mergeable summaries, Agarwal
  et al., PODS 2012): each task keeps at most ``capacity`` counters, and
  summing the per-task counters undercounts any item by at most
  ``total / (capacity + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.session import ship_by_value

ship_by_value(__name__)

# Sketch size for per-term distinct counts (relative error about 0.8%).
TERM_LG_K = 14
# Sketch size for one global distinct count (relative error about 0.07%).
GLOBAL_LG_K = 21
# Misra-Gries counters per task: each count is low by at most total / 20001.
HEAVY_HITTER_CAPACITY = 20_000


def approx_distinct(col: Column, lg_k: int = GLOBAL_LG_K) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_document_frequency(tokens: DataFrame, lg_k: int = TERM_LG_K) -> DataFrame:
    """``term, df_est``: distinct ``doc_id`` values per term, one pass over the tokens."""
    return tokens.groupBy("term").agg(approx_distinct(F.col("doc_id"), lg_k).alias("df_est"))


def approx_vocabulary_size(tokens: DataFrame, lexicon_words: DataFrame) -> DataFrame:
    """``n_terms_est, n_unknown_est``: distinct terms, and those absent from the lexicon."""
    words = lexicon_words.select(F.col("word").alias("term")).distinct().withColumn("_known", F.lit(True))
    # Distinct terms first: no term is frequent in the join, whatever the lexicon's size.
    marked = tokens.select("term").distinct().join(words, on="term", how="left")
    unknown = F.when(F.col("_known").isNull(), F.col("term"))
    return marked.agg(
        approx_distinct(F.col("term")).alias("n_terms_est"),
        approx_distinct(unknown).alias("n_unknown_est"),
    )


def approx_distinct_items(items: DataFrame, col: str = "item") -> DataFrame:
    """``n_est``: the number of distinct values of ``col``."""
    return items.agg(approx_distinct(F.col(col)).alias("n_est"))


def _misra_gries(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            values = batch.column(0).flatten()
            if len(values) == 0:
                continue
            counts = pd.Series(values.to_numpy(zero_copy_only=False)).value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = np.partition(summary.to_numpy(), len(summary) - capacity - 1)[len(summary) - capacity - 1]
                summary = summary - cut
                summary = summary[summary > 0]
        if len(summary):
            yield pa.RecordBatch.from_pydict(
                {"item": pa.array(summary.index.astype(str)), "n": pa.array(summary.to_numpy(), pa.int64())}
            )

    return run


def approx_top_items(term_arrays: DataFrame, k: int = 100, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """``item, n_est``: the ``k`` most frequent items of an array column, in one pass.

    Each task summarises its rows with at most ``capacity`` counters; the
    per-task counters are summed by item and the ``k`` largest kept.
    """
    summaries = term_arrays.select(F.col(term_arrays.columns[0]).alias("terms")).mapInArrow(
        _misra_gries(capacity), "item string, n bigint"
    )
    merged = summaries.groupBy("item").agg(F.sum("n").alias("n_est"))
    return merged.orderBy(F.col("n_est").desc(), F.col("item")).limit(k)
