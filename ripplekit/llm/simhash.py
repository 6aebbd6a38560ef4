"""SimHash near-duplicate detection with pigeonring candidate filtering.

A fingerprint's 64 bits lie in five segments on a ring. If two fingerprints
differ in at most four bits, there is a segment from which every chain of
1, 2, 3, 4 and 5 neighbouring segments differs in at most 0, 1, 2, 3 and 4
bits. The first three of these conditions fix bits that both fingerprints
share, which become join keys; candidates under one key then have to keep the
budget of each longer chain, the last of which is the full Hamming distance.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplekit.llm.texts import identified_texts, text_bytes, written
from ripplekit.operators.components import components
from ripplekit.session import ship_package

DISTANCE = 4
SEGMENTS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))
SHORT_RUN = 12
BLOCK = 20_000


def _bits(start: int, stop: int) -> int:
    return (1 << stop) - (1 << start)


def _keys() -> tuple[list[int], list[list[int]]]:
    """Bit masks of the join keys, and for each the masks of its growing chains.

    Behind an equal segment, the next one differs in at most one bit and the
    next two in at most two. With both cut in halves, A B and C D, one of the
    pairs AB, AC, AD, BC, BD is therefore equal.
    """
    masks, chains = [], []
    for i in range(len(SEGMENTS)):
        ring = [SEGMENTS[(i + j) % len(SEGMENTS)] for j in range(len(SEGMENTS))]
        (a, b), (c, d) = ([_bits(s, (s + e) // 2), _bits((s + e) // 2, e)] for s, e in ring[1:3])
        grown = [sum(_bits(*s) for s in ring[:n + 1]) for n in range(len(ring))]
        for pair in (a | b, a | c, a | d, b | c, b | d):
            masks.append(_bits(*ring[0]) | pair)
            chains.append(grown)
    return masks, chains


KEY_MASKS, _CHAINS = _keys()
CHAINS = np.array(_CHAINS, np.uint64)


def fingerprint(text: bytes, words_in_shingle: int = 4) -> int:
    """A bit is set if it is set in over half of the shingles' XXH64 hashes (seed 42)."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    reach = min(words_in_shingle, len(words)) - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts[:len(words) - reach].tolist(), ends[reach:].tolist())], np.uint64)
    counts = np.empty((8, 8), np.int64)  # [bit of a byte, byte]
    blocks = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), blocks)
        counts[bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0)
    return sum(1 << (8 * byte + bit) for bit, byte in np.argwhere(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit integer) of each row's whole text."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(text) for text in text_bytes(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return identified_texts(docs).mapInArrow(run, "doc_id bigint, fingerprint bigint")


def within_budgets(differing: np.ndarray, key: np.ndarray | int) -> np.ndarray:
    """Whether each chain of segments from the key's first one stays within its share of the distance."""
    chains = CHAINS[key]
    kept = np.bitwise_count(differing & chains[..., 0]) == 0
    for n in range(1, len(SEGMENTS)):
        kept &= np.bitwise_count(differing & chains[..., n]) <= (n + 1) * DISTANCE // len(SEGMENTS)
    return kept


def linked(values: np.ndarray, key: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between distinct fingerprints: each one
    reached leaves the rest, so a dense group takes few comparisons."""
    ends: list[np.ndarray] = [np.empty((2, 0), np.uint64)]
    rest = values
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            near = within_budgets(rest ^ at, key)
            if near.any():
                ends.append(np.stack([np.full(near.sum(), at), rest[near]]))
                waiting += list(rest[near])
                rest = rest[~near]
    return tuple(np.concatenate(ends, 1))


def runs_linked(keys: np.ndarray, parts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of rows that share a key and its bits."""
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])])
    lengths = np.diff(np.r_[starts, len(keys)])
    run = np.repeat(np.where(lengths <= SHORT_RUN, np.arange(len(starts)), -1 - np.arange(len(starts))), lengths)
    ends = [linked(values[s:s + n], keys[s]) for s, n in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN])]
    for step in range(1, SHORT_RUN):
        at = np.flatnonzero((run[step:] == run[:-step]) & (run[step:] >= 0))
        at = at[within_budgets(values[at] ^ values[at + step], keys[at])]
        ends.append((values[at], values[at + step]))
    return np.concatenate([e[0] for e in ends]), np.concatenate([e[1] for e in ends])


def _rows(a: np.ndarray, b: np.ndarray | None, key=None, part=None, block=None) -> pa.RecordBatch:
    """Links, or with ``b`` missing the rows of one block of a long run."""
    n = len(a)
    columns = [pa.array(a.view(np.int64)), pa.nulls(n, pa.int64()) if b is None else pa.array(b.view(np.int64))]
    for value, kind in ((key, pa.int32()), (part, pa.int64()), (block, pa.int32())):
        columns.append(pa.nulls(n, kind) if value is None else pa.array(np.full(n, value), kind))
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "key", "part", "block"])


def _link_sorted(batches, size: int):
    """Links of rows sorted by key. A run longer than ``size`` is linked block
    by block, and its rows are passed on to be linked between blocks."""
    keys, parts, values, block = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.uint64), 0
    for batch in batches:
        new = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("key", "part", "fingerprint")]
        keys, parts, values = (np.concatenate(x) for x in zip((keys, parts, values), (new[0], new[1], new[2].view(np.uint64))))
        while len(keys):
            ends = np.flatnonzero((keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])) + 1
            if block and len(ends):  # the end of a long run
                cut = ends[0]
                yield _rows(*linked(values[:cut], keys[0]))
                yield _rows(values[:cut], None, keys[0], parts[0], block)
                block = 0
            elif len(ends):  # whole runs; the last one may go on in the next batch
                cut = ends[-1]
                yield _rows(*runs_linked(keys[:cut], parts[:cut], values[:cut]))
            elif len(keys) > size:
                cut = size
                yield _rows(*linked(values[:cut], keys[0]))
                yield _rows(values[:cut], None, keys[0], parts[0], block)
                block += 1
            else:
                break
            keys, parts, values = keys[cut:], parts[cut:], values[cut:]
    if len(keys):
        yield _rows(*linked(values, keys[0]))
        if block:
            yield _rows(values, None, keys[0], parts[0], block)


def links(distinct: DataFrame, block: int = BLOCK) -> DataFrame:
    """Enough pairs ``a``, ``b`` of fingerprints within the distance to connect all that are linked."""
    ship_package(distinct.sparkSession)
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in KEY_MASKS])
    keyed = distinct.select(F.posexplode(masks).alias("key", "part"), "fingerprint")
    found = written(keyed.repartition("key", "part").sortWithinPartitions("key", "part")
                    .mapInArrow(partial(_link_sorted, size=block), "a bigint, b bigint, key int, part bigint, block int"), "links")
    waiting = found.where("block IS NOT NULL")
    if waiting.isEmpty():
        return found.select("a", "b")
    # Every two blocks of a long run meet in a group of their own.
    last = waiting.groupBy("key", "part").agg(F.max("block").alias("last"))
    pairs = (waiting.join(last, ["key", "part"])
             .select("key", "part", "a", "block", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other"))
             .where("block <> other")
             .select("key", "part", "a", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def between(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = linked(rows["a"].to_numpy().view(np.uint64), int(rows["key"].iloc[0]))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    across = pairs.groupBy("key", "part", "i", "j").applyInPandas(between, "a bigint, b bigint")
    return found.where("block IS NULL").select("a", "b").union(across)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Rows whose fingerprints differ in at most ``DISTANCE`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. A null,
    empty or blank text has fingerprint 0 and is linked like any other. A row
    without a ``doc_id`` takes part and may have a null ``component_id`` if no
    row of its group has one. Repeated rows are kept, other columns dropped.
    """
    prints = written(fingerprints(docs), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    rooted = written(distinct.join(roots, "fingerprint", "left")
                     .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "roots")
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest ``doc_id`` stays.

    Repeated rows count once. Rows without a ``doc_id`` can't be named as a
    group's document and stay as they are. Different texts that share an id
    stay or go together, none stands in for another.
    """
    kept = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where("doc_id IS NULL"))
