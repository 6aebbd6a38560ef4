"""User-defined incremental aggregates with partial aggregation.

An :class:`IncrementalAggregate` declares an accumulator and four steps:
``create``, ``add`` (a whole pandas batch at a time), ``merge`` and
``result``. :func:`aggregate_by` runs it the way Spark runs its own
aggregates: every task folds its rows into one accumulator per group
(map-side partial aggregation, bounded by the groups the task sees), the
partial accumulators are shuffled by group, and each group merges its
partials (at most one per task) and finishes.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ripplekit.operators.state import scan_groups
from ripplekit.session import ship_package


class IncrementalAggregate:
    """Base class: subclasses set ``acc_schema`` and ``result_type`` and
    implement the four steps on tuples of plain Python values."""

    acc_schema: str = ""
    result_type: str = ""

    def create(self) -> tuple:
        raise NotImplementedError

    def add(self, acc: tuple, values: pd.Series) -> tuple:
        raise NotImplementedError

    def merge(self, a: tuple, b: tuple) -> tuple:
        raise NotImplementedError

    def result(self, acc: tuple):
        raise NotImplementedError


class Mean(IncrementalAggregate):
    """Mean of the non-null values, null when there are none; accumulator (sum, count)."""

    acc_schema = "acc_sum double, acc_count bigint"
    result_type = "double"

    def create(self):
        return (0.0, 0)

    def add(self, acc, values):
        v = values.dropna()
        return (acc[0] + float(v.sum()), acc[1] + int(v.shape[0]))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return acc[0] / acc[1] if acc[1] else None


def aggregate_by(df: DataFrame, keys: list[str], value: str, agg: IncrementalAggregate,
                 out: str) -> DataFrame:
    """Apply ``agg`` to column ``value`` per group of ``keys``."""
    ship_package(df.sparkSession)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    acc_struct = T._parse_datatype_string(agg.acc_schema)
    acc_names = [f.name for f in acc_struct.fields]
    partial_schema = T.StructType(key_fields + list(acc_struct.fields))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for key, part in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                accs[key] = agg.add(accs.get(key, agg.create()), part[value])
        rows = [tuple(k) + tuple(a) for k, a in accs.items()]
        yield pd.DataFrame(rows, columns=keys + acc_names)

    partial = df.select(*keys, value).mapInPandas(fold, partial_schema)
    out_fields = key_fields + [T.StructField(out, T._parse_datatype_string(agg.result_type))]
    out_schema = T.StructType(out_fields)

    def finish(key: tuple, pdf: pd.DataFrame) -> list[tuple]:
        acc = agg.create()
        for row in pdf[acc_names].itertuples(index=False):
            acc = agg.merge(acc, tuple(row))
        return [tuple(key) + (agg.result(acc),)]

    # Partials of one group (at most one per task) meet in one task and merge there.
    return scan_groups(partial, keys, [], finish, out_schema.simpleString()[len("struct<"):-1].replace(":", " "),
                       keys + [out])
