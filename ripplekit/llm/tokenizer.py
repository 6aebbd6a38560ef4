"""Exact token ids of white-space separated words, remembered between texts."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# A full memory takes about 250 MB of a Python worker; with much less, rare words are encoded again and again.
WORDS_KEPT = 700_000
LONGEST_KEPT = 64
beyond_latin = re.compile("[^\\x00-\\xff]").search


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON text; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> str:
    """The printable letter that byte-level BPE writes for each of the 256 bytes:
    itself where it is visible in Latin-1, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return "".join(chr(b if b in visible else 0x100 + hidden.index(b)) for b in range(256))


class Memo(dict):
    """A dictionary that computes missing entries and forgets all when full."""

    def __init__(self, compute, size: int, longest: int = 1 << 30):
        super().__init__()
        self.compute, self.size, self.longest = compute, size, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


class WordEncoder:
    """Encodes words for tokenizers that drop white space, so no token spans two words.

    ``ids[word]`` maps a word's UTF-8 bytes to its ids as little-endian
    unsigned 32-bit integers. A text's ids are those of its words in a row,
    for any split at spaces and line breaks.
    """

    def __init__(self, spec: str, words_kept: int = WORDS_KEPT, pieces_kept: int = WORDS_KEPT):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        if "Regex" not in (steps[0].get("pattern") or {}):
            raise ValueError("the tokenizer must first split texts by a pattern that drops white space")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)").search
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = byte_letters()
        self.plain_decoder = parts["decoder"] is None
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self.tokenize = self.tokenizer.model.tokenize
        self.pieces = Memo(self._piece, pieces_kept, LONGEST_KEPT)
        self.ids = Memo(self._word, words_kept, LONGEST_KEPT)

    def _piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = charmap_decode(piece.encode(), "strict", self.letters)[0]
        return b"".join([self.packed[t.id] for t in self.tokenize(piece)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        # Latin-1 letters are composed already, so only their case changes.
        plain = text.lower() if text.isascii() or not beyond_latin(text) else None
        if plain is not None:
            if plain.isalpha():
                return self.pieces[plain]
            letters = plain.rstrip(string.punctuation)
            if letters.isalpha():  # the marks behind a word are one piece
                return self.pieces[letters] + self.pieces[plain[len(letters):]]
        if self.special(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if plain is None:
            plain = self.tokenizer.normalizer.normalize_str(text)
        return b"".join([self.pieces[p] for p in self.split(plain)])

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.ids.__getitem__, text.replace(b"\n", b" ").split(b" ")))

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.plain_decoder:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder per Python worker, kept between its tasks."""
    return WordEncoder(spec)
