"""Near duplicates among embeddings, by products of quantised tiles.

Vectors are scaled to unit length, quantised to eight bits and dealt into
tiles, and every two tiles meet in a task. Their product of small integers
gives each cosine up to the two vectors' own quantisation errors, which are
known exactly. Only pairs that could reach the threshold within these bounds
are computed again in double precision. A task reports how many links each
vector has and which vectors hang together, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplekit.llm.texts import written
from ripplekit.llm.vectors import finite, matrix, tile_count, tile_of
from ripplekit.operators.components import components
from ripplekit.session import ship_package

COSINE = 0.9
TILE = 8_192
ROWS_AT_ONCE = 512
PAIRS_AT_ONCE = 1 << 16
# Above the rounding errors of the single-precision scaling of exact integer products.
ROUNDING = 1e-5


class Quantised:
    """Unit vectors, their eight-bit forms with a scale for each, and the length of what rounding lost."""

    def __init__(self, rows: np.ndarray):
        # Scaled by the largest component first, so that no square overflows or vanishes.
        rows = rows / np.abs(rows).max(1, keepdims=True)
        self.unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(1) / 127
        self.small = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - self.small * self.scale[:, None], axis=1)


def linked_pairs(a: Quantised, b: Quantised, cosine: float, same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs with at least this cosine, each once; with ``same``, ``a`` and ``b`` are one tile.

    If both vectors are replaced by their quantised forms, their product
    changes by at most ``error_a + error_b + error_a * error_b``.
    """
    # Products of eight-bit integers add up exactly in single precision (up to 1,040 components).
    exact = np.float32 if a.small.shape[1] <= 1_040 else np.float64
    columns = b.small.astype(exact).T
    for start in range(0, len(a.small), ROWS_AT_ONCE):
        stop = min(start + ROWS_AT_ONCE, len(a.small))
        first = start if same else 0
        products = a.small[start:stop].astype(exact) @ columns[:, first:]
        products *= a.scale[start:stop, None].astype(exact)
        most = a.error[start:stop].max()
        least = (cosine - ROUNDING - most - b.error[first:] * (1 + most)) / b.scale[first:]
        i, j = np.nonzero(products >= least.astype(exact))
        i, j = i + start, j + first
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), PAIRS_AT_ONCE):
            x, y = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
            near = np.einsum("ij,ij->i", a.unit[x], b.unit[y]) >= cosine
            yield x[near], y[near]


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b``; ``root`` holds each place's smallest member and is kept flat."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(root, a, b)
        while (root[root] != root).any():
            root[:] = root[root]


def _compare_tiles(cosine: float):
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        _, i, j = (k.as_py() for k in key)
        nodes, tiles, copies = (rows.column(c).to_numpy() for c in ("node", "tile", "copies"))
        vectors = matrix(rows.column("embedding"))
        at = np.flatnonzero(tiles == i), np.flatnonzero(tiles == j)
        a = Quantised(vectors[at[0]])
        b = a if i == j else Quantised(vectors[at[1]])
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for x, y in linked_pairs(a, b, cosine, i == j):
            x, y = at[0][x], at[1][y]
            links += np.bincount(x, copies[y], len(nodes)).astype(np.int64)
            links += np.bincount(y, copies[x], len(nodes)).astype(np.int64)
            unite(root, x, y)
        met = links > 0
        return pa.table({"node": nodes[met], "links": links[met], "root": nodes[root[met]]})

    return compare


def vector_groups(vectors: DataFrame, cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Rows whose cosine is at least ``cosine`` are linked. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest ``vec_id``
    reachable over links, and the row of that id is ``kept``. Equal vectors
    are compared once and count as often as they occur, so large groups of
    copies cost nothing extra. Every vector meets every other: the work grows
    with the square of the number of different vectors.

    Vectors that are null, empty, zero or hold a null or non-finite component,
    and those of different lengths, link with nothing. Rows that share an id
    are rows of their own. A row without an id takes part; its component is
    null if no row of it has an id. Other columns are dropped.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0)
    distinct = written(rows.where(usable).groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                       .withColumn("node", F.monotonically_increasing_id()), "vectors")
    tiles = tile_count(distinct, tile)
    placed = distinct.select("node", "copies", "embedding", F.size("embedding").alias("length"), tile_of("node", tiles).alias("tile"))
    # Each tile meets itself and every other one in a group of their own.
    meeting = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
               .withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")}).drop("other"))
    found = written(meeting.groupBy("length", "i", "j").applyInArrow(_compare_tiles(cosine), "node bigint, links bigint, root bigint"),
                    "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select("node", "root")).withColumnRenamed("root", "group")
    grouped = written(distinct.drop("embedding").join(links, "node", "left").join(roots, "node", "left")
                      .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                              "least", F.coalesce("group", "node").alias("group")), "vector-groups")
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    known = distinct.select("embedding", "node").join(grouped.join(least, "group").select("node", "n_links", "component_id"), "node")
    joined = rows.where(usable).join(known.drop("node"), "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
