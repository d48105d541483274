"""Session-level helpers: the shared work folder, and what it holds.

Intermediate outputs (checkpoints, saved stage results, staging folders)
go under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. A local session without that setting gets a
private temporary folder; a cluster session without it is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def ship_by_value(module_name: str) -> None:
    """Send the Python code of ``module_name`` with each task that uses it.

    Functions run by ``mapInArrow`` are pickled; by default a function from
    an importable module is pickled as a reference, which only works when
    the package is installed on every executor. Registering the module by
    value makes the tasks self-contained.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from ``spark.checkpoint.dir``.

    ``spark.checkpoint.dir`` is fixed when the application starts; a local
    session started without it gets a private temporary folder, registered
    as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="textmill-")
        sc.setCheckpointDir(path)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/textmill-work/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan is read twice and both reads must see identical rows
    (for example row ids), and where a lost executor must not force a
    recomputation that could differ.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new work folder and read back: as :func:`reliable_checkpoint`, but compressed and by column."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list ``path``."""
    try:
        _files(spark, path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and modification time of every data file under ``path``; contents are not read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return listing.select("path", "length", "modificationTime")


def listing_digest(spark: SparkSession, path: str) -> str | None:
    """Digest of the data files under ``path`` (names, sizes, modification times), or None if there is no such path.

    It changes whenever a file is added, removed or rewritten, and is cheap
    even for very large inputs.
    """
    if not path_exists(spark, path):
        return None
    mixed = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = _files(spark, path).agg(F.count(F.lit(1)), F.sum("length"), F.sum(mixed)).first()
    return ":".join(str(value) for value in row)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Save a short text (a marker or a manifest) as the only line of the folder ``path``."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_small_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    row = spark.read.text(path).first()
    return row.value if row else None
