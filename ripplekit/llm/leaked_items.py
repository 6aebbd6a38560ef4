"""Benchmark items that stand in training texts.

The test items form a BM25 index, each item's own score scaled to 1. Every
passage of every document is a query. As in block-max WAND, a passage first
adds up the highest weights that its words have in each small block of items;
only blocks whose bound reaches the threshold are scored item by item. What
is retrieved must also share most words of the item's question and its answer,
or of both together where the answer is short. Passages are as long as the
items looked for: short items are searched in short ones, so a long item in
the same benchmark changes nothing for them.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplekit.llm.texts import identified_texts, text_strings
from ripplekit.llm.tokenizer import Memo
from ripplekit.session import ship_package

K1, B = 1.2, 0.75
THRESHOLD = 0.6
OVERLAP = 0.8
# In a shorter answer, a single changed word weighs too much to clear a text.
ANSWER_WORDS = 5
BLOCK = 8
# Items of up to this many words share the shortest passages; each further length has twice as many.
SHORT_WORDS = 32
INDEX_CHARS = 200_000
GROUP_WORDS = 200_000
MARKS = string.punctuation + "«»“”„‘’…–—¿¡"


def plain(word: str) -> str:
    return word.lower().strip(MARKS)


def words_of(text: str) -> list[str]:
    """Lower-case words without the marks around them."""
    return [w for w in map(plain, text.split()) if w]


class ItemCounts:
    """What BM25 needs to know of all items: their number, their words, and how many hold each word."""

    def __init__(self, items: Iterable[tuple[int, str, str]] = ()):
        self.items, self.words, self.holding = 0, 0, Counter()
        for _, question, answer in items:
            words = words_of(question) + words_of(answer)
            self.items += 1
            self.words += len(words)
            self.holding.update(set(words))


def _half_passage(item: tuple[int, str, str]) -> int:
    """Words in half a passage for this item; two halves in a row hold it whole, wherever it starts."""
    size = len(item[1].split()) + len(item[2].split())
    return SHORT_WORDS << max(0, (-(-size // SHORT_WORDS) - 1).bit_length())


class ItemIndex:
    """BM25 weights of the items' words, and their maxima over blocks of items."""

    def __init__(self, items: list[tuple[int, str, str]], counted: ItemCounts | None = None):
        counted = counted or ItemCounts(items)
        # Similar lengths share a block, which keeps its maxima tight. No block has items with different passages.
        self.items: list[tuple[int | None, str, str]] = []
        self.lengths: list[tuple[int, slice]] = []
        for half, group in groupby(sorted(items, key=lambda i: (_half_passage(i), len(i[1]) + len(i[2]))), _half_passage):
            first = len(self.items) // BLOCK
            self.items += group
            self.items += [(None, "", "")] * (-len(self.items) % BLOCK)
            self.lengths.append((half, slice(first, len(self.items) // BLOCK)))
        self.questions = [set(words_of(q)) for _, q, _ in self.items]
        self.answers = [set(words_of(a)) for _, _, a in self.items]
        texts = [words_of(q) + words_of(a) for _, q, a in self.items]
        self.terms = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        counts = np.zeros((len(self.terms) + 1, len(texts)), np.float32)
        for i, text in enumerate(texts):
            for word in text:
                counts[self.terms[word], i] += 1
        sizes = np.maximum(counts.sum(0), 1)
        holding = np.array([counted.holding[w] for w in self.terms] + [0])[:, None]
        weights = (np.log(1 + (counted.items - holding + 0.5) / (holding + 0.5)) * counts * (K1 + 1)
                   / (counts + K1 * (1 - B + B * sizes * counted.items / counted.words)))
        weights[-1] = 0  # words of no item
        self.weights = (weights / np.maximum(weights.sum(0), 1e-9)).astype(np.float32)
        self.highest = self.weights.reshape(len(weights), -1, BLOCK).max(2)
        self.numbers = Memo(self._number, 400_000, 64)

    def _number(self, word: str) -> int:
        return self.terms.get(plain(word), -1)

    def search(self, words: np.ndarray, starts: np.ndarray, blocks: slice) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) of all scores from the threshold up, for the items of some blocks.

        ``words`` are numbers of known words without repeats in a passage, ``starts`` the passages' first ones.
        """
        bounds = np.add.reduceat(self.highest[words, blocks], starts)
        ends = np.append(starts[1:], len(words))
        passages, found = np.nonzero(bounds >= THRESHOLD)
        for passage, block in zip(passages.tolist(), (found + blocks.start).tolist()):
            scores = self.weights[words[starts[passage]:ends[passage]], block * BLOCK:(block + 1) * BLOCK].sum(0)
            for i in np.flatnonzero(scores >= THRESHOLD).tolist():
                yield passage, block * BLOCK + i, float(scores[i])

    def retrieved(self, known: np.ndarray, sizes: np.ndarray, half: int,
                  blocks: slice) -> Iterator[tuple[int, int, int, float]]:
        """(text, first word of the passage, item, score) over passages of two halves, for the items of some blocks.

        ``known`` are the numbers of all words of the texts, ``sizes`` how many each text has.
        """
        place = np.arange(len(known)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        halves = np.maximum(-(-sizes // half), 1)
        offset = np.cumsum(halves) - halves
        own = place // half + np.repeat(offset, sizes)
        met = self.highest[:, blocks].any(1)[known]
        own, known = own[met], known[met]
        opens = np.zeros(halves.sum() + 1, bool)
        opens[offset] = True
        # Each word belongs to the passage that starts in its half and to the one before in the same text.
        before = ~opens[own]
        pairs = np.unique(np.concatenate([own, own[before] - 1]) * len(self.weights) + np.concatenate([known, known[before]]))
        if len(pairs):
            passage, words = np.divmod(pairs, len(self.weights))
            starts = np.flatnonzero(np.diff(passage, prepend=-1))
            for found, item, score in self.search(words, starts, blocks):
                number = int(passage[starts[found]])
                text = int(np.searchsorted(offset, number, side="right")) - 1
                yield text, (number - int(offset[text])) * half, item, score

    def leaks(self, texts: list[str]) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, shared part of the question, of the answer), best passage of each."""
        lists = [t.split() for t in texts]
        known = np.array([n for t in lists for n in map(self.numbers.__getitem__, t)], np.int64)
        sizes = np.array([len(t) for t in lists])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for half, blocks in self.lengths:
            for text, begin, item, score in self.retrieved(known, sizes, half, blocks):
                own = set(map(plain, lists[text][begin:begin + 2 * half]))
                question, answer = self.questions[item], self.answers[item]
                shared = [len(own & part) / len(part) if part else 1.0 for part in (question, answer)]
                if len(answer) < ANSWER_WORDS:
                    whole = question | answer
                    told = max(shared[1], len(own & whole) / len(whole))
                else:
                    told = shared[1]
                if min(shared[0], told) >= OVERLAP:
                    best[text, item] = max(best.get((text, item), (0.0,)), (score, *shared))
        for (text, item), result in sorted(best.items()):
            yield text, item, *result


def read_items(items: DataFrame, part: int, parts: int) -> list[tuple[int, str, str]]:
    """One bounded share of the test items: id, question, answer. Items without text are left out."""
    rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").distinct().collect()
    found = []
    for item_id, text in rows:
        if text and words_of(text):
            # Where question and answer share a text, the last sentence answers.
            sentences = re.split(r"(?<=[.?!])\s+", text.strip())
            found.append((item_id, " ".join(sentences[:-1]) or sentences[0], sentences[-1]))
    return found


def _groups(batches) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of batches with bounded text."""
    for batch in batches:
        texts, start, size = text_strings(batch), 0, 0
        for i, text in enumerate(texts):
            size += len(text) // 5 + 1
            if size >= GROUP_WORDS or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start:i + 1]
                start, size = i + 1, 0


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of bounded size that together hold all items; a benchmark rarely needs a second one.

    Words weigh the same however the items are split.
    """
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // INDEX_CHARS
    counted = ItemCounts(i for part in range(parts) for i in read_items(items, part, parts)) if parts > 1 else None
    for part in range(parts):
        if found := read_items(items, part, parts):
            yield ItemIndex(found, counted)


def find_leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and test item that it holds.

    ``score`` is the best passage's BM25 score as a share of the item's own;
    ``question_overlap`` and ``answer_overlap`` are the shares of their words
    in that passage. Null, empty and clean texts have no row, null and
    repeated ids are kept, other columns are dropped.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items):
        def run(batches, index=index):
            for batch, texts in _groups(batches):
                rows = [(batch.column("doc_id")[t].as_py(), index.items[i][0], *scores) for t, i, *scores in index.leaks(texts)]
                kinds = [pa.int64()] * 2 + [pa.float64()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.union(identified_texts(docs).mapInArrow(run, schema))
    return found


def without_leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, whose texts hold no test item."""
    ship_package(docs.sparkSession)
    for index in item_indexes(items):
        def run(batches, index=index):
            for batch, texts in _groups(batches):
                leaking = {t for t, *_ in index.leaks(texts)}
                yield batch.filter(pa.array([i not in leaking for i in range(len(texts))], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
