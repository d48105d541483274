"""Exact row positions within groups, without sending a group to one task.

``row_number()`` over ``Window.partitionBy(group)`` puts every row of a
group into a single task, which fails when one group (one year, one
bucket, one whole report) holds a large share of the data. Here the rows
are range-partitioned on (group, order) instead, so a large group spreads
over many tasks. Each task numbers its own rows; a small table of
per-task counts, one row per (task, group) pair, gives every task the
offset at which its run of a group starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import reliable_checkpoint

# Runs of a group within a task up to which their offsets are broadcast.
MAX_RUNS = 500_000
_ROW_BITS = 33  # monotonically_increasing_id(): partition index << 33 | row index
_ROW_MASK = (1 << _ROW_BITS) - 1


def ordered_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    pos: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos``, the 1-based position of each row within its group in ``order_cols`` order.

    Rows that tie on every order column get distinct, arbitrary positions.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c) for c in group_cols] + order
    # Without a number, adaptive execution sizes the ranges by the data.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    # Checkpointing fixes the row ids: both reads below see the same rows
    # in the same tasks, even if an executor is lost in between.
    tagged = reliable_checkpoint(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))
    )
    runs = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    runs = runs.select(
        F.col("_part").alias("_rpart"),
        *[F.col(c).alias(f"_r_{c}") for c in group_cols],
        "_offset",
        "_first",
    )
    # One row per (task, group) run: the rows stay where they are and get the
    # offsets sent, unless there are very many groups.
    runs = reliable_checkpoint(runs)
    if runs.count() <= MAX_RUNS:
        runs = F.broadcast(runs)
    cond = F.col("_part") == F.col("_rpart")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    joined = tagged.join(runs, on=cond, how="inner")
    return joined.withColumn(
        pos, F.col("_offset") + F.col("_idx") - F.col("_first") + F.lit(1)
    ).drop("_mid", "_part", "_idx", "_offset", "_first", "_rpart", *[f"_r_{c}" for c in group_cols])
