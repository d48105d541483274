"""Vectors as whole numbers, for operators whose results must not depend on rounding."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """``id, label, vector`` of the rows with a whole vector, and the number of its components.

    Null and empty vectors, vectors with a null or non-finite component and vectors
    of another length than that of the smallest id are left out. Without
    rows the number is 0.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    ).where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
    size = rows.agg(F.min(F.struct("id", F.size("vector").alias("size")))["size"]).first()[0] or 0
    return rows.where(F.size("vector") == size), size


def largest_component(size: int) -> int:
    """The bound on components within which squared distances and products of ``size`` components fit 64 bits."""
    return math.isqrt((2**63 - 1) // max(size, 1)) // 2


def whole_numbers(vectors: pa.ListArray, size: int, scale: int) -> np.ndarray:
    """One row of integers ``floor(scale * x)`` per vector, held within :func:`largest_component`."""
    real = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    bound = largest_component(size)
    return np.clip(np.floor(real * scale), -bound, bound).astype(np.int64)
