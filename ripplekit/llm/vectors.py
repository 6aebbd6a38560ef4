"""Shared helpers for embeddings: usable rows and Arrow columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector has components, none of them null, infinite or NaN."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def tile_of(key: str, tiles: int) -> Column:
    """An even, repeatable share of rows out of ``tiles``."""
    return F.pmod(F.xxhash64(key), F.lit(tiles)).cast("int")


def tile_count(rows: DataFrame, size: int) -> int:
    return 1 + rows.count() // size
