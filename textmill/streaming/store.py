"""A result table kept current by micro-batches that each add their own part.

Layout under the table folder:

* ``log/batch_id=<n>``: what micro-batch ``n`` contributes, grouped by key
  (a count, a minimum, a maximum). A batch that runs again overwrites its
  own partition, so nothing is counted twice, and it reads no earlier state,
  so its work follows the batch and not the history.
* ``snapshots/upto=<n>``: the contributions of all batches up to ``n``
  combined, written every few batches; ``finished/upto=<n>`` marks it as
  complete.

Reading combines the newest complete snapshot with the log after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import path_exists

SNAPSHOT_EVERY = 20


@dataclass(frozen=True)
class Table:
    """Keys and values of a result table; ``values`` names how each is combined: ``sum``, ``min`` or ``max``."""

    schema: str
    keys: tuple[str, ...]
    values: dict[str, str]

    def combine(self, rows: DataFrame) -> DataFrame:
        parts = [getattr(F, how)(name).alias(name) for name, how in self.values.items()]
        return rows.groupBy(*self.keys).agg(*parts)


def _at(path: str, kind: str, batch_id: int | None = None) -> str:
    names = {"log": "batch_id", "snapshots": "upto", "finished": "upto"}
    folder = f"{path.rstrip('/')}/{kind}"
    return folder if batch_id is None else f"{folder}/{names[kind]}={batch_id}"


def record(rows: DataFrame, path: str, batch_id: int) -> None:
    """Save what batch ``batch_id`` contributes, one row per key."""
    rows.write.mode("overwrite").parquet(_at(path, "log", batch_id))


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch of the newest complete snapshot, if there is one."""
    if not path_exists(spark, _at(path, "finished")):
        return None
    return spark.read.schema("done boolean, upto long").parquet(_at(path, "finished")).agg(F.max("upto")).first()[0]


def current(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """The combined rows of all batches so far."""
    snapshot = latest_snapshot(spark, path)
    rows = spark.createDataFrame([], table.schema)
    if path_exists(spark, _at(path, "log")):
        log = spark.read.parquet(_at(path, "log"))
        rows = (log if snapshot is None else log.where(F.col("batch_id") > snapshot)).select(*rows.columns)
    if snapshot is not None:
        rows = rows.unionByName(spark.read.parquet(_at(path, "snapshots", snapshot)))
    return table.combine(rows)


def maybe_snapshot(spark: SparkSession, path: str, table: Table, batch_id: int, every: int = SNAPSHOT_EVERY) -> None:
    """After every ``every``-th batch, save the combined rows as a snapshot."""
    if (batch_id + 1) % every or latest_snapshot(spark, path) == batch_id:
        return
    current(spark, path, table).write.mode("overwrite").parquet(_at(path, "snapshots", batch_id))
    mark = spark.createDataFrame([(True,)], "done boolean").coalesce(1)
    mark.write.mode("overwrite").parquet(_at(path, "finished", batch_id))
