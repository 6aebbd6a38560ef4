"""Results delivered as a main output and side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_outputs(rows: DataFrame, column: str, path: str | None) -> DataFrame:
    """``rows``; with a ``path``, written there first, in a new folder with one
    table ``<column>=<value>`` for each output, and read back."""
    if path is None:
        return rows
    rows.write.partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
