"""Run a plan that stops on bad input as an all-or-nothing job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textmill.session import new_work_dir


class BadInputError(ValueError):
    """A row of the input stopped a strict job."""


STOP_MARKER = "USER_RAISED_EXCEPTION"


def run_strict(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Every row of ``df``, saved in a work folder; raises ``BadInputError`` if a row stops the plan.

    A failed run leaves no readable output in the folder.
    """
    spark = df.sparkSession
    folder = folder or new_work_dir(spark, "strict")
    try:
        df.write.mode("errorifexists").parquet(folder)
    except Exception as exc:  # the stop raised inside a task arrives wrapped by Py4J
        if STOP_MARKER not in str(exc):
            raise
        raise BadInputError(str(exc).splitlines()[0]) from exc
    return spark.read.schema(df.schema).parquet(folder)
