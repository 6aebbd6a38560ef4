"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors become integers, and every score is an exact integer inner product,
found by the method of the Four Russians. For each eight dimensions of an
anchor, a table holds the sums of all 256 subsets of its components. Eight
bits of a row, one of each dimension and all of the same weight, index such a
table, and the sums of each weight are shifted and added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplekit.llm.texts import written
from ripplekit.llm.vectors import finite, matrix, tile_count, tile_of
from ripplekit.session import ship_package

SCALE = 256
# Scaled components beyond this could make a score overflow 64 bits.
LARGEST = 1 << 24
TILE = 8_192
ANCHORS_IN_TILE = 4_096
ANCHORS_AT_ONCE = 128
ROWS_AT_ONCE = 1_024


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """[plane, eight dimensions, row]: packed bits of the components in two's complement, lowest plane first."""
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))
    planes = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((rows >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(planes)])


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """[eight dimensions, subset, anchor]: the sum of each subset of the anchor's components there."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Exact inner products [anchor, row] for a few anchors at a time, each with the first one's place."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    kind = np.int32 if 2 * largest < 1 << 31 else np.int64
    planes = bit_planes(rows).astype(np.intp)
    for first in range(0, len(anchors), ANCHORS_AT_ONCE):
        sums = subset_sums(anchors[first:first + ANCHORS_AT_ONCE], kind)
        found = np.empty((sums.shape[2], len(rows)), kind)
        for start in range(0, len(rows), ROWS_AT_ONCE):
            part = planes[:, :, start:start + ROWS_AT_ONCE]
            total = np.zeros((part.shape[2], sums.shape[2]), kind)
            picked = np.empty_like(total)
            for plane in range(len(part) - 1, -1, -1):
                total <<= 1
                for group, table in zip(part[plane], sums):
                    total += np.take(table, group, axis=0, out=picked, mode="clip")
                if plane == len(part) - 1:  # the sign's weight is negative
                    np.negative(total, out=total)
            found[:, start:start + ROWS_AT_ONCE] = total.T
        yield first, found


def highest(own: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    at = np.arange(len(own))
    if len(own) > n:
        at = np.flatnonzero(own >= np.partition(own, len(own) - n)[len(own) - n])
    return at[np.lexsort((ids[at], -own[at].astype(np.int64)))[:n]]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


POSITIVES = pa.schema([(c, pa.int64()) for c in ("anchor", "anchor_id", "row", "positive_id", "positive_score")])
NEGATIVES = pa.schema([(c, pa.int64()) for c in ("anchor", "positive", "anchor_id", "positive_id", "negative_id",
                                                 "positive_score", "negative_score")])


def _columns(rows: pa.Table) -> tuple[np.ndarray, ...]:
    return tuple(rows.column(c).to_numpy() for c in ("row", "vec_id", "label")) + (matrix(rows.column("values")).astype(np.int64),)


def _positives(n: int):
    """The best rows of each anchor's label within one tile."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            anchor, anchor_id, anchor_label, vectors = _columns(anchors)
            row, row_id, row_label, values = _columns(rows)
            for label in np.intersect1d(anchor_label, row_label):
                a, r = np.flatnonzero(anchor_label == label), np.flatnonzero(row_label == label)
                for first, scored in scores(vectors[a], values[r]):
                    for place, own in zip(a[first:], scored):
                        others = np.flatnonzero(row[r] != anchor[place])
                        for at in others[highest(own[others], row_id[r[others]], n)]:
                            found.append((anchor[place], anchor_id[place], row[r[at]], row_id[r[at]], own[at]))
        return _table(found, POSITIVES)

    return find


def _negatives(n: int, least: int, most: int):
    """The best rows of other labels in each positive's range, within one tile."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            anchor, anchor_id, anchor_label, vectors = _columns(anchors)
            _, row_id, row_label, values = _columns(rows)
            positives = anchors.column("positives").to_pylist()
            for first, scored in scores(vectors, values):
                for place, own in enumerate(scored, first):
                    other = row_label != anchor_label[place]
                    for p in positives[place]:
                        low, high = -(-least * p["positive_score"] // 100), most * p["positive_score"] // 100
                        near = np.flatnonzero((own >= low) & (own <= high) & other)
                        for at in near[highest(own[near], row_id[near], n)]:
                            found.append((anchor[place], p["row"], anchor_id[place], p["positive_id"], row_id[at],
                                          p["positive_score"], own[at]))
        return _table(found, NEGATIVES)

    return find


def mine_hard_negatives(vectors: DataFrame, anchors: Column | None = None, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, scale: int = SCALE, tile: int = TILE) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its first ``positives`` positives.

    ``anchors`` tells which rows are anchors (default: a ``vec_id`` divisible
    by 50). A component x counts as floor(scale * x), a score is the inner
    product of two rows' integers; higher ones come first, ties by smaller
    ``vec_id``. Positives are other rows of the anchor's label. Negatives have
    another label and score between ``least`` and ``most`` percent of the
    positive. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Every row is scored against every anchor, in tiles of bounded size; only
    the best few of a tile leave it, so frequent labels need no care.

    Rows without an id, a label or a vector, with a null or non-finite
    component, or with one beyond ``LARGEST`` once scaled take no part. Only
    vectors of one length are compared. Repeated rows are rows of their own;
    other columns are dropped, an empty table gives an empty one.
    """
    ship_package(vectors.sparkSession)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    fits = ~F.exists("embedding", lambda x: F.abs(x.cast("double") * scale) >= LARGEST)
    is_anchor = F.col("vec_id") % 50 == 0 if anchors is None else anchors
    rows = written(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(finite("embedding")).where(fits)
                   .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"), "label",
                           scaled.alias("values"), F.size("embedding").alias("length"), is_anchor.alias("is_anchor")), "labelled-vectors")
    # Columns of its own keep the two sides apart where they meet.
    chosen = rows.where("is_anchor").select(*[F.col(c).alias(c) for c in rows.columns])
    tiles, blocks = tile_count(rows, tile), tile_count(chosen, ANCHORS_IN_TILE)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Each tile of rows meets each block of anchors in a task.
    keys = ["length", "tile", "block"]
    dealt = rows.withColumns({"tile": tile_of("row", tiles), "block": every(blocks)}).groupBy(*keys)

    def meeting(anchor_rows: DataFrame) -> DataFrame:
        return anchor_rows.withColumns({"block": tile_of("row", blocks), "tile": every(tiles)})

    def best(found: DataFrame, keys: list[str], score: str, other: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = meeting(chosen).groupBy(*keys).cogroup(dealt).applyInArrow(
        _positives(positives), "anchor bigint, anchor_id bigint, row bigint, positive_id bigint, positive_score bigint")
    paired = written(best(near, ["anchor"], "positive_score", "positive_id", positives)
                     .groupBy("anchor").agg(F.collect_list(F.struct("row", "positive_id", "positive_score")).alias("positives")), "positives")
    asked = chosen.join(paired.withColumnRenamed("anchor", "row"), "row")
    found = meeting(asked).groupBy(*keys).cogroup(dealt).applyInArrow(
        _negatives(negatives, least, most), "anchor bigint, positive bigint, anchor_id bigint, positive_id bigint, "
                                            "negative_id bigint, positive_score bigint, negative_score bigint")
    return best(found, ["anchor", "positive"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
