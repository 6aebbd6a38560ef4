"""Sequential per-group logic over sorted partitions.

Some decisions depend on earlier decisions (a timer is only set when none is
pending), which window functions cannot express. Such logic runs in Python
over rows that Spark has already partitioned by group and sorted: one pass
per task over Arrow batches, one call per group. Callers first cut each key
into independent segments (where the state provably resets), so a busy key
is spread over many groups and tasks.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ripplekit.session import ship_package


def scan_groups(df: DataFrame, keys: list[str], order: list[str],
                fn: Callable[[tuple, pd.DataFrame], list[tuple]] | None, schema: str,
                columns: list[str],
                batch_fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Run ``fn(key, rows)`` on every group of ``keys``, rows sorted by ``order``.

    ``fn`` returns output tuples matching ``columns`` / ``schema``. A group
    that spans Arrow batches is held until its last one, so only one
    incomplete group is held at a time. ``batch_fn`` instead receives many
    complete groups at once (sorted) and returns their output frame, for
    logic vectorised across groups.
    """
    ship_package(df.sparkSession)

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        if batch_fn is not None:
            return batch_fn(pdf)[columns]
        out: list[tuple] = []
        for key, g in pdf.groupby(keys, sort=False, dropna=False):
            out.extend(fn(key if isinstance(key, tuple) else (key,), g))
        return pd.DataFrame(out, columns=columns)

    def of_group(rows: pd.DataFrame, one: pd.Series) -> pd.Series:
        """Which rows belong to the group of ``one``; null keys are one group."""
        own = pd.Series(True, index=rows.index)
        for k in keys:
            own &= rows[k].isna() if pd.isna(one[k]) else (rows[k] == one[k]).fillna(False).astype(bool)
        return own

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # pieces of the last group, joined once it is whole
        for pdf in batches:
            if pdf.empty:
                continue
            last = pdf.iloc[-1]
            if held and of_group(pdf, held[0].iloc[0]).all():
                held.append(pdf)
                continue
            rows = pd.concat([*held, pdf], ignore_index=True) if held else pdf
            tail = of_group(rows, last)
            held = [rows[tail]]
            if not tail.all():
                yield apply(rows[~tail])
        if held:
            yield apply(pd.concat(held, ignore_index=True))

    arranged = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return arranged.mapInPandas(run, schema)
