"""Ordered per-key scans that do not put a hot key in one task.

Running aggregates ("so far" values) and neighbour lookups (previous or next
rows) are naturally ``Window.partitionBy(key).orderBy(...)``, but then one
task holds a whole key, and a key may hold a large share of all rows. Here
the order is first cut into *chunks*: contiguous ranges of the ordering
column with boundaries at approximate quantiles, so chunks are balanced for
every key at once. Each (key, chunk) is scanned by its own window; a small
per-(key, chunk) summary table (one row per occupied chunk) carries what
earlier or later chunks contribute, and is joined back.

Results do not depend on the chunking; ``spark.ripplekit.scan.rowsPerChunk``
only changes the plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK_CONF = "spark.ripplekit.scan.rowsPerChunk"
DEFAULT_ROWS_PER_CHUNK = 4_000_000
CHUNK = "_chunk"


def _rows_per_chunk(df: DataFrame, rows_per_chunk: int | None) -> int:
    if rows_per_chunk:
        return rows_per_chunk
    return int(df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, str(DEFAULT_ROWS_PER_CHUNK)))


def with_chunks(df: DataFrame, order_col: str | Column, rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``_chunk``: an integer that never decreases as ``order_col`` grows.

    A frame that already has ``_chunk`` (from an earlier scan in the same
    order) is returned as it is. Otherwise a count decides the number of chunks; only when more than one is needed
    does a second pass find approximate quantiles of ``order_col`` (numeric
    or timestamp) as boundaries. The driver receives one number per chunk.
    """
    if CHUNK in df.columns:
        return df
    c = F.col(order_col) if isinstance(order_col, str) else order_col
    target = _rows_per_chunk(df, rows_per_chunk)
    num = F.unix_micros(c) if dict(df.select(c.alias("_o")).dtypes)["_o"].startswith("timestamp") else c
    staged = df.withColumn("_order_num", num.cast("double"))
    chunks = max(1, math.ceil(staged.count() / target))
    if chunks == 1:
        return staged.drop("_order_num").withColumn(CHUNK, F.lit(0))
    bounds = staged.approxQuantile("_order_num", [i / chunks for i in range(1, chunks)], 1.0 / (4 * chunks))
    splits = [-math.inf] + sorted(set(b for b in bounds if b is not None)) + [math.inf]
    from pyspark.ml.feature import Bucketizer
    bucketed = Bucketizer(splits=splits, inputCol="_order_num", outputCol="_chunk_d",
                          handleInvalid="keep").transform(staged)
    return bucketed.withColumn(CHUNK, F.col("_chunk_d").cast("int")).drop("_order_num", "_chunk_d")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


@dataclass
class Running:
    """A running aggregate: ``kind`` is ``count``, ``sum``, ``min``, ``max`` or ``first``."""

    name: str
    kind: str
    col: str | None = None
    exclusive: bool = False   # only rows with a strictly smaller (single) order value


def running(df: DataFrame, keys: list[str], order: list[str], specs: list[Running],
            chunk_col: str | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """Add inclusive running aggregates per key in ``order`` (rows up to and including each row)."""
    chunked = with_chunks(df, chunk_col or order[0], rows_per_chunk)
    order_cols = [F.col(o) for o in order]
    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    w_ex = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols).rangeBetween(Window.unboundedPreceding, -1)
    inner_exprs, part_exprs, prior_exprs = [], [F.count(F.lit(1)).alias("_rows")], []
    w_prior = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior_exprs.append(F.sum("_rows").over(w_prior).alias("_prior_rows"))
    for s in specs:
        col = F.col(s.col) if s.col else F.lit(1)
        if s.kind == "count":
            inner_exprs.append(F.count(F.lit(1)).over(w_in).alias(f"_i_{s.name}"))
            part_exprs.append(F.count(F.lit(1)).alias(f"_c_{s.name}"))
            prior_exprs.append(F.sum(f"_c_{s.name}").over(w_prior).alias(f"_p_{s.name}"))
        elif s.kind in ("sum", "min", "max"):
            fn = getattr(F, s.kind)
            if s.exclusive and len(order) != 1:
                raise ValueError("exclusive running aggregates need a single order column")
            inner_exprs.append(fn(col).over(w_ex if s.exclusive else w_in).alias(f"_i_{s.name}"))
            part_exprs.append(fn(col).alias(f"_c_{s.name}"))
            prior_fn = F.sum if s.kind == "sum" else fn
            prior_exprs.append(prior_fn(f"_c_{s.name}").over(w_prior).alias(f"_p_{s.name}"))
        elif s.kind == "first":
            inner_exprs.append(F.first(col).over(w_in).alias(f"_i_{s.name}"))
            part_exprs.append(F.min_by(col, F.struct(*order_cols)).alias(f"_c_{s.name}"))
            prior_exprs.append(F.first(f"_c_{s.name}").over(w_prior).alias(f"_p_{s.name}"))
        else:
            raise ValueError(f"unknown running aggregate {s.kind!r}")
    scanned = chunked.select("*", *inner_exprs)
    # The summary reuses the scan's (key, chunk) partitioning: no second pass over the input.
    summary = scanned.groupBy(*keys, CHUNK).agg(*part_exprs).select(*keys, CHUNK, *prior_exprs)
    joined = _null_safe_join(scanned, summary, keys + [CHUNK])
    has_prior = F.coalesce(F.col("_prior_rows"), F.lit(0)) > 0
    outs = []
    for s in specs:
        i, p = F.col(f"_i_{s.name}"), F.col(f"_p_{s.name}")
        if s.kind in ("count", "sum"):
            outs.append((F.coalesce(p, F.lit(0)) + i).alias(s.name))
        elif s.kind == "min":
            outs.append(F.least(p, i).alias(s.name))
        elif s.kind == "max":
            outs.append(F.greatest(p, i).alias(s.name))
        else:
            outs.append(F.when(has_prior, p).otherwise(i).alias(s.name))
    return joined.select(*df.columns, *outs)


def neighbours(df: DataFrame, keys: list[str], order: list[str], carry: list[str], prev: int = 0,
               nxt: int = 0, chunk_col: str | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``_prev1.._prev{prev}`` and ``_next1.._next{nxt}``: structs of the ``carry``
    columns of the rows before and after each row of its key in ``order``
    (null where there is none)."""
    chunked = with_chunks(df, chunk_col or order[0], rows_per_chunk)
    order_cols = [F.col(o) for o in order]
    row = F.struct(*[F.col(c) for c in carry])
    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    scanned = chunked.select("*", row.alias("_row"),
                             F.row_number().over(w_in).alias("_rn"),
                             F.count(F.lit(1)).over(Window.partitionBy(*keys, CHUNK)).alias("_cnt"),
                             *[F.lag(row, i).over(w_in).alias(f"_in_prev{i}") for i in range(1, prev + 1)],
                             *[F.lead(row, i).over(w_in).alias(f"_in_next{i}") for i in range(1, nxt + 1)])
    # Per chunk: its first ``nxt`` and last ``prev`` rows (bounded), in order.
    edge = scanned.where((F.col("_rn") <= nxt) | (F.col("_rn") > F.col("_cnt") - prev))
    summary = edge.groupBy(*keys, CHUNK).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_rn").alias("rn"), F.col("_row").alias("row"))))
        .alias("_edge"), F.first("_cnt").alias("_cnt_s"))
    heads = F.transform(F.filter("_edge", lambda e: e["rn"] <= nxt), lambda e: e["row"])
    tails = F.transform(F.filter("_edge", lambda e: e["rn"] > F.col("_cnt_s") - prev), lambda e: e["row"])
    summary = summary.select(*keys, CHUNK, heads.alias("_heads"), tails.alias("_tails"))
    w_s = Window.partitionBy(*keys).orderBy(CHUNK)
    after = [F.lead("_heads", i).over(w_s) for i in range(1, nxt + 1)]
    before = [F.lag("_tails", i).over(w_s) for i in range(prev, 0, -1)]
    empty = F.array().cast(summary.schema["_heads"].dataType)
    summary = summary.select(
        *keys, CHUNK,
        (F.slice(F.concat(*[F.coalesce(a, empty) for a in after]), 1, max(nxt, 1)) if nxt else empty)
        .alias("_following"),
        (F.concat(*[F.coalesce(b, empty) for b in before]) if prev else empty).alias("_preceding"))
    joined = _null_safe_join(scanned, summary, keys + [CHUNK])
    outs = []
    for i in range(1, nxt + 1):
        # rows of this chunk after the current one: _cnt - _rn; the rest come from later chunks
        from_following = F.get(F.col("_following"), (F.lit(i) - (F.col("_cnt") - F.col("_rn")) - 1).cast("int"))
        outs.append(F.when(F.col("_cnt") - F.col("_rn") >= i, F.col(f"_in_next{i}"))
                    .otherwise(from_following).alias(f"_next{i}"))
    for i in range(1, prev + 1):
        # rows before the current one in this chunk: _rn - 1; earlier ones come from the end of _preceding
        from_preceding = F.get(F.col("_preceding"),
                               (F.size("_preceding") - (F.lit(i) - (F.col("_rn") - 1))).cast("int"))
        outs.append(F.when(F.col("_rn") - 1 >= i, F.col(f"_in_prev{i}"))
                    .otherwise(from_preceding).alias(f"_prev{i}"))
    return joined.select(*df.columns, *outs)
