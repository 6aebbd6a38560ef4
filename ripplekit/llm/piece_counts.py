"""Numbers of tokens under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces in a word; dynamic
programming carries the best score and its number of pieces to each position.
Ties go to the piece that starts first, characters without a piece cost ten
less than the worst piece and count as their bytes.
"""

from __future__ import annotations

import os
from functools import lru_cache
from math import inf
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ripplekit.llm.texts import identified_texts, text_strings
from ripplekit.llm.tokenizer import Memo
from ripplekit.session import ship_package

SPACE = "▁"
UNKNOWN_COST = 10.0


def read_pieces(path: str | None = None) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a model file, by default ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``; control, unknown and byte pieces never match text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


class PieceCounter:
    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.letters = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_COST
        self.words = Memo(self._word, 400_000, 64)

    def _word(self, word: str) -> int:
        """Pieces on the best path through one word with its leading space mark."""
        text = SPACE + word
        matches = self.automaton.iter(text)  # by end, the longest first
        if not self.letters.issuperset(text):
            unknown = [(i, (1, self.unknown, len(c.encode()))) for i, c in enumerate(text) if c not in self.letters]
            matches = sorted([*matches, *unknown], key=itemgetter(0))
        scores, counts = [0.0] + [-inf] * len(text), [0] * (len(text) + 1)
        for last, (length, score, pieces) in matches:
            start = last + 1 - length
            score += scores[start]
            if score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = score, counts[start] + pieces
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a text whose spaces each open a new word; the empty text has none."""
        return sum(map(self.words.__getitem__, text.replace(SPACE, " ").removeprefix(" ").split(" "))) if text else 0


@lru_cache(maxsize=2)
def piece_counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(pieces)


def count_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each row's whole text.

    A null or empty text has no tokens. Null and repeated ids are kept, other
    columns dropped.
    """
    ship_package(docs.sparkSession)
    pieces = read_pieces(model)

    def run(batches):
        counter = piece_counter(pieces)
        for batch in batches:
            counts = [counter.count(text) for text in text_strings(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return identified_texts(docs).mapInArrow(run, "doc_id bigint, n_tokens bigint")
