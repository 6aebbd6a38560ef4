"""One-permutation MinHash fingerprints of word shingles.

Every shingle of five words is hashed once; the hash picks a bin and competes
for that bin's minimum. Empty bins borrow from filled ones by optimal
densification: a fixed random walk, the same for all texts, tries bins until
it meets a filled one. The low bits of each bin are packed into the
fingerprint, and the share of equal bins is corrected for chance agreement.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplekit.llm.texts import identified_texts, text_strings, written
from ripplekit.session import ship_package

WORDS = 5
BINS = 256
BITS = 4
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
COMMON = 1 << 20
GROUP = 500_000
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))
WALK = mixed(np.arange(BINS * 64, dtype=np.uint64)).reshape(64, BINS).astype(np.int64) % BINS


@lru_cache(maxsize=2)
def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers_for(base: int, count: int) -> np.ndarray:
    """Powers of ``base``; those that all but very long texts need are computed once."""
    return powers(base, COMMON)[:count] if count <= COMMON else powers.__wrapped__(base, count)


def shingles(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words (of all words if a text has fewer), and whose text each is in."""
    letters = np.frombuffer(b"\n".join(texts), np.uint8)
    inside = np.zeros(len(letters) + 2, bool)
    np.logical_not(SPACES[letters], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    # A word's hash is a difference of prefix sums, moved to the start of the texts.
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(LETTERS[letters] * powers_for(BASE, len(letters)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers_for(INVERSE, len(letters))[starts])
    owners = np.concatenate([owner, np.full(words, -1)])
    hashes = np.concatenate([hashes, np.zeros(words, np.uint64)])
    joined = np.zeros(len(starts), np.uint64)
    for i in range(words):
        own = owners[i:len(starts) + i] == owner
        joined = np.where(own, joined * np.uint64(BASE) + hashes[i:len(starts) + i], joined)
    first = np.diff(owner, prepend=-1) > 0
    whole = own | first  # of a short text only the run from its first word
    return mixed(joined[whole]), owner[whole]


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """Low bits of each bin, one row per text; all zero for a text without words."""
    hashes, owner = shingles(texts)
    # The top byte of a hash is its bin.
    least = np.full(len(texts) * BINS, EMPTY)
    np.minimum.at(least, owner * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes)
    least = least.reshape(-1, BINS)
    filled = least != EMPTY
    row, bin_ = np.nonzero(~filled & filled.any(1, keepdims=True))
    source = bin_
    for step in WALK:
        lost = np.flatnonzero(~filled[row, source])
        if not len(lost):
            break
        source = source.copy()
        source[lost] = step[bin_[lost]]
    # A walk that never met a filled bin takes the first one.
    source = np.where(filled[row, source], source, filled.argmax(1)[row])
    least[row, bin_] = least[row, source]
    # Mixed with the bin's number, so that bins filled by one hash agree by chance one by one.
    least = mixed(least + np.arange(BINS, dtype=np.uint64) * np.uint64(BASE))
    least[~filled.any(1)] = 0
    return (least & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def packed(bins: np.ndarray) -> str:
    """The bins' bits as hexadecimal digits, one per bin."""
    return (bins[::2] << 4 | bins[1::2]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity: equal bins, less those equal by chance."""
    chance = 0.5 ** BITS
    return max(0.0, (float(np.mean(a == b)) - chance) / (1 - chance))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compared(ids: list, texts: list[str]) -> list[tuple]:
    """Result rows of all texts but the last, each compared with the one behind it."""
    own = fingerprints([t.encode() for t in texts])
    changed = [edited(a, b).encode() for a, b in zip(texts, texts[1:])]
    blended = fingerprints(changed) if changed else []
    return [(ids[i], len(texts[i]), hashlib.sha256(changed[i]).hexdigest(), packed(own[i]), packed(blended[i]),
             likeness(own[i], blended[i]), likeness(own[i], own[i + 1])) for i in range(len(changed))]


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each whole text and of its blend with the next document.

    Documents follow each other by ascending ``doc_id`` (rows without one
    first), the last is followed by the first, and a single one by itself. A
    null text counts as empty. Rows that share an id keep an arbitrary order
    between them; other columns are dropped.
    """
    ship_package(docs.sparkSession)
    fields = [(f.split()[0], pa.int64() if "bigint" in f else pa.float64() if "double" in f else pa.string())
              for f in RESULT.split(", ")]

    def table(rows: list[tuple], part: int, edge: str | None = None, texts: list[str] | None = None) -> pa.RecordBatch:
        columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), fields)]
        columns += [pa.array([part] * len(rows), pa.int32()), pa.array([edge] * len(rows), pa.string()),
                    pa.array(texts or [None] * len(rows), pa.string())]
        return pa.RecordBatch.from_arrays(columns, [n for n, _ in fields] + ["part", "edge", "text"])

    def run(batches):
        """Neighbours within a partition; its first and last document are passed on with their texts."""
        part, ids, texts, size = TaskContext.get().partitionId(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_strings(batch)):
                if not ids:
                    yield table([(doc_id, *[None] * 6)], part, "first", [text])
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size > GROUP and len(ids) > 1:
                    yield table(compared(ids, texts), part)
                    ids, texts, size = ids[-1:], texts[-1:], len(text)
        if len(ids) > 1:
            yield table(compared(ids, texts), part)
        if ids:
            yield table([(ids[-1], *[None] * 6)], part, "last", texts[-1:])

    ordered = identified_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    found = written(ordered.mapInArrow(run, f"{RESULT}, part int, edge string, text string"), "minhash")

    # One row per range partition: which one follows, the last wrapping to the first.
    firsts = found.where("edge = 'first'")
    following = Window.orderBy("part")
    order = firsts.select("part").select("part", F.lead("part").over(following).alias("next_part"))
    order = order.crossJoin(firsts.agg(F.min("part").alias("lowest"))).select("part", F.coalesce("next_part", "lowest").alias("next_part"))
    seams = (found.where("edge = 'last'").select("part", "doc_id", "text").join(order, "part")
             .join(firsts.select(F.col("part").alias("next_part"), F.col("text").alias("following")), "next_part")
             .select("doc_id", "text", "following"))

    def join_seams(batches):
        for batch in batches:
            rows = [compared([doc_id], [text, following])[0]
                    for doc_id, text, following in zip(*(batch.column(i).to_pylist() for i in range(3)))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), fields)], [n for n, _ in fields])

    return found.where("edge IS NULL").select(*[n for n, _ in fields]).union(seams.mapInArrow(join_seams, RESULT))
