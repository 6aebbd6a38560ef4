"""Shared helpers of the text operators: Arrow batches and written tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ripplekit.session import ensure_checkpoint_dir


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column as UTF-8 bytes; null becomes the empty text."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()), "").cast(pa.large_binary()).to_pylist()


def text_strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as strings; null becomes the empty text."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()), "").to_pylist()


def bounded_slices(batches: Iterable[pa.RecordBatch], size: int = 1 << 21, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of batches that each hold at most ``size`` bytes of text, or one row.

    What an operator keeps in memory then depends on the longest text, not on
    how many rows a batch has. The slice in use is the only one it holds.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def identified_texts(docs: DataFrame, *others: str) -> DataFrame:
    """The columns an operator reads, with their expected types; extra columns are left behind."""
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text", *others)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder, which all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    Later steps then read the files instead of repeating the work, and a lost
    executor costs only its running tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
