"""Loading the Parquet tables a job reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ripplekit.session import scratch_dir


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; ``columns`` prunes the scan."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back,
    so that several uses don't repeat the work and a lost executor costs only its running tasks."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
