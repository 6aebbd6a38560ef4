"""BPE encoding with content-defined chunks that are encoded once and reused.

A rolling hash over the text's bytes sets the chunk borders, so a passage that
several documents share is cut the same way wherever it stands. A chunk's whole
words are encoded once and remembered. The word fragments at a join of two
chunks are re-encoded together, out to the white space on both sides, where
tokens agree exactly because none spans white space.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ripplekit.llm.texts import bounded_slices, identified_texts, text_bytes
from ripplekit.llm.tokenizer import Memo, WordEncoder, read_tokenizer
from ripplekit.session import ship_package

CHUNK_BITS = 9
LEAST_CHUNK = 64
# What a Python worker remembers, about 60 MB. Pieces take longest to encode, so most room is theirs.
WORDS_KEPT = 80_000
PIECES_KEPT = 150_000
CHUNKS_KEPT = 14_000
LONGEST_CHUNK_KEPT = 2_048
GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_borders(text: bytes, bits: int = CHUNK_BITS) -> list[int]:
    """Borders of chunks of about ``2 ** bits`` bytes, set by the 32 bytes before each."""
    rolled = GEAR[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        before = rolled[:-step] << np.uint32(step)
        rolled = rolled.copy()
        rolled[step:] += before
    borders = [0]
    for cut in (np.flatnonzero(rolled >> np.uint32(32 - bits) == 0) + 1).tolist():
        if cut - borders[-1] >= LEAST_CHUNK:
            borders.append(cut)
    if borders[-1] < len(text):
        borders.append(len(text))
    return borders


class ChunkEncoder:
    """Encodes texts chunk by chunk; equal chunks of all texts it sees are encoded once."""

    def __init__(self, words: WordEncoder):
        self.words = words
        self.chunks = Memo(self._chunk, CHUNKS_KEPT, LONGEST_CHUNK_KEPT)

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes | None]:
        """The fragment before the first white space, ids of the whole words, the fragment after the last."""
        head, *inner = chunk.replace(b"\n", b" ").split(b" ")
        if not inner:
            return head, b"", None
        tail = inner.pop()
        return head, b"".join(map(self.words.ids.__getitem__, inner)), tail

    def encode(self, text: bytes) -> bytes:
        ids, joined = [], []
        borders = chunk_borders(text)
        for start, end in zip(borders, borders[1:]):
            head, inner, tail = self.chunks[text[start:end]]
            joined.append(head)
            if tail is not None:
                ids += self.words.ids[b"".join(joined)], inner
                joined = [tail]
        ids.append(self.words.ids[b"".join(joined)])
        return b"".join(ids)


@lru_cache(maxsize=1)
def chunk_encoder(spec: str) -> ChunkEncoder:
    return ChunkEncoder(WordEncoder(spec, WORDS_KEPT, PIECES_KEPT))


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document's whole text, and the text they decode to.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, one row per input row. A null or empty text has no ids and
    decodes to the empty text. Null and repeated ids are kept as they are,
    other columns are dropped, an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    spec = read_tokenizer(tokenizer)

    def run(batches):
        encoder = chunk_encoder(spec)
        for batch in bounded_slices(batches):
            ids = [encoder.encode(text) for text in text_bytes(batch)]
            decoded = [encoder.words.decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return identified_texts(docs).mapInArrow(run, "doc_id bigint, ids binary, decoded string")
