"""Mapping rows with per-task setup and teardown (the equivalent of a rich map function)."""

from __future__ import annotations

from typing import Any, Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ripplekit.session import ship_package


def map_with_lifecycle(df: DataFrame, fn: Callable[[pd.DataFrame, Any, int], pd.DataFrame], schema: str,
                       setup: Callable[[int], Any] | None = None,
                       teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Apply ``fn(batch, resource, task_index)`` to every Arrow batch of each task.

    ``setup(task_index)`` runs once per task before its first batch and its
    result is passed to ``fn``; ``teardown(resource)`` runs after the last
    batch, also when ``fn`` fails.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task_index = TaskContext.get().partitionId()
        resource = setup(task_index) if setup else None
        try:
            for pdf in batches:
                yield fn(pdf, resource, task_index)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)
