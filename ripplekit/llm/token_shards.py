"""Token-id files compressed by pair grammars, with random access.

Documents are encoded in ascending ``doc_id`` order and stored in shards of
about a million ids. In each shard, frequent pairs of neighbouring symbols are
replaced by new symbols, again and again (Re-Pair). A shard is one row of a
Parquet table, so any store that Spark writes to can hold the files:

``part``, ``first``: range partition, and ids in it before the shard;
``doc_ids``, ``lengths``: the documents in order, and their numbers of ids;
``rules``: the pair behind each new symbol, from the vocabulary's size upwards;
``spans``: how many ids each new symbol stands for;
``symbols``: the compressed sequence. Numbers are little-endian and unsigned,
of 16 bits in ``rules`` and ``symbols`` and of 32 bits in ``spans``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.llm.texts import identified_texts, text_bytes
from ripplekit.llm.tokenizer import read_tokenizer, word_encoder
from ripplekit.session import ship_package

SHARD_IDS = 1_000_000
SYMBOLS = 1 << 16
ROUNDS = 4
RULES_PER_ROUND = 4_000
LEAST_PAIRS = 8
SHARD_SCHEMA = ("part int, first bigint, doc_ids array<bigint>, lengths array<bigint>, "
                "rules binary, spans binary, symbols binary")


def frequent_pairs(pairs: np.ndarray, end_id: int, room: int) -> np.ndarray:
    """The most frequent pairs that can be replaced at the same time: no symbol
    is the left part of one and the right part of another."""
    keys, counts = np.unique(pairs, return_counts=True)
    often = (counts >= LEAST_PAIRS) & (keys >> 16 != end_id) & (keys & 0xFFFF != end_id)
    keys, counts = keys[often], counts[often]
    chosen, side = [], {}
    for key in keys[np.argsort(-counts, kind="stable")[:2 * RULES_PER_ROUND]].tolist():
        left, right = key >> 16, key & 0xFFFF
        if left == right:
            free = left not in side
        else:
            free = side.get(left, "left") == "left" and side.get(right, "right") == "right"
        if free:
            side[left], side[right] = ("both", "both") if left == right else ("left", "right")
            chosen.append(key)
            if len(chosen) == min(room, RULES_PER_ROUND):
                break
    return np.array(chosen, np.uint32)


def compress(ids: np.ndarray, vocabulary: int, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grammar of a sequence: rules (pairs), the ids each stands for, remaining symbols.

    ``end_id`` never enters a pair, so each document keeps its own symbols.
    """
    symbols, rules = ids.astype(np.uint32), []
    spans = np.ones(SYMBOLS, np.uint32)
    free = vocabulary
    for _ in range(ROUNDS):
        pairs = symbols[:-1] << np.uint32(16) | symbols[1:]
        chosen = frequent_pairs(pairs, end_id, SYMBOLS - free) if len(pairs) else pairs
        if not len(chosen):
            break
        order = np.argsort(chosen)
        known = chosen[order]
        lefts, rights = np.zeros((2, SYMBOLS), bool)
        lefts[chosen >> 16] = rights[chosen & 0xFFFF] = True
        at = np.flatnonzero(lefts[symbols[:-1]] & rights[symbols[1:]])
        found = np.minimum(np.searchsorted(known, pairs[at]), len(known) - 1)
        hit = known[found] == pairs[at]
        at, found = at[hit], found[hit]
        # Only pairs of equal symbols overlap: in a run, take every other one.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        even = (np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))) % 2 == 0
        at, found = at[even], found[even]
        symbols[at] = free + order[found]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        spans[free:free + len(chosen)] = spans[chosen >> 16] + spans[chosen & 0xFFFF]
        rules.append(chosen)
        free += len(chosen)
    rules = np.concatenate(rules) if rules else np.empty(0, np.uint32)
    return np.stack([rules >> 16, rules & 0xFFFF], 1).astype("<u2"), spans[vocabulary:free].astype("<u4"), symbols.astype("<u2")


class ShardReader:
    """Ids of one stored shard, as a whole or by position."""

    def __init__(self, rules: bytes, spans: bytes, symbols: bytes, vocabulary: int):
        self.vocabulary = vocabulary
        self.symbols = np.frombuffer(symbols, "<u2")
        self.ids = [i.to_bytes(4, "little") for i in range(vocabulary)]
        for left, right in np.frombuffer(rules, "<u2").reshape(-1, 2).tolist():
            self.ids.append(self.ids[left] + self.ids[right])
        lengths = np.ones(len(self.ids), np.int64)
        lengths[vocabulary:] = np.frombuffer(spans, "<u4")
        self.ends = np.cumsum(lengths[self.symbols])

    def read(self, start: int, stop: int) -> bytes:
        """Ids from ``start`` up to ``stop``, expanding only the symbols that cover them."""
        if start >= stop:
            return b""
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[first - 1]) if first else 0
        ids = b"".join(map(self.ids.__getitem__, self.symbols[first:last + 1].tolist()))
        return ids[4 * (start - before):4 * (stop - before)]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1) -> None:
    """Encode every whole text, append ``end_id``, and write the shards to a new folder.

    A null or empty text is stored as ``end_id`` alone. Rows without a
    ``doc_id`` come first, rows that share one stay next to each other; an
    empty table gives an empty one. Other columns are not stored.
    """
    ship_package(docs.sparkSession)
    spec = read_tokenizer(tokenizer)

    def shard(part: int, first: int, doc_ids: list, texts: list[bytes], vocabulary: int) -> pa.RecordBatch:
        rules, spans, symbols = compress(np.frombuffer(b"".join(texts), "<u4"), vocabulary, end_id)
        row = [part, first, doc_ids, [len(t) // 4 for t in texts], rules.tobytes(), spans.tobytes(), symbols.tobytes()]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        names = ["part", "first", "doc_ids", "lengths", "rules", "spans", "symbols"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    def run(batches):
        encoder, end = word_encoder(spec), end_id.to_bytes(4, "little")
        part, first, size, doc_ids, texts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch)):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= SHARD_IDS:
                    yield shard(part, first, doc_ids, texts, len(encoder.tokens))
                    first, size, doc_ids, texts = first + size, 0, [], []
        if doc_ids:
            yield shard(part, first, doc_ids, texts, len(encoder.tokens))

    ordered = identified_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Documents of stored shards: ``doc_id``, ``start`` (ids of all documents before it), ``ids``."""
    ship_package(spark)
    vocabulary = len(word_encoder(read_tokenizer(tokenizer)).tokens)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                reader = ShardReader(row["rules"], row["spans"], row["symbols"], vocabulary)
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                begins = ends - row["lengths"]
                ids = [reader.read(a, b) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["first"] + row["part_start"], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    # One row per range partition, so the broadcast side stays in the thousands.
    return (shards.join(F.broadcast(starts), "part")
            .mapInArrow(run, "doc_id bigint, start bigint, ids binary"))
