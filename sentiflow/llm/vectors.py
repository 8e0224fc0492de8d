"""Embedding tables as blocks of numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USABLE = ("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
          "AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)")


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``embedding`` as doubles and its length ``width``.

    Vectors that are null, zero or hold a null or non-finite component are left out, and so are
    null ids.  Of rows that share an id, the one that sorts first counts.
    """
    rows = table.filter(f"vec_id IS NOT NULL AND ({USABLE})").select(
        "vec_id", F.struct("label", F.col("embedding").cast("array<double>").alias("embedding")).alias("v"))
    return rows.groupBy("vec_id").agg(F.min("v").alias("v")).select(
        "vec_id", "v.label", "v.embedding", F.size("v.embedding").alias("width"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def from_bytes(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(-1, width)
