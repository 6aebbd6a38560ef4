"""Personal data in texts, also where it is disguised.

Plain identifiers are found in the text as it stands. A second pass rewrites
disguises with transducers that keep offsets: look-alike letters of other
scripts, spelled-out digits, and ``at`` / ``dot`` for the signs. Identifiers in
the rewritten text are mapped back to the characters they came from.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame

from ripplekit.llm.texts import bounded_slices, identified_texts, text_strings
from ripplekit.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every number-like identifier lies within one such stretch.
NUMBERS = re.compile(r"[+0-9][0-9+\x20().-]*")
# Where a run of digits can't start an address, no later digit of the run can.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
# Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = dict(zip("аеорсухіјѕԁкмтвнАВЕКМНОРСТХІЈЅαοντρικ",
                      "aeopcyxijsdkmtbhABEKMHOPCTXIJSaovtpik"))
LOOKALIKES |= {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}  # full-width forms
WORD = "|".join(DIGIT_WORDS)
# In "look at the dot here" a dot is a thing, unless one of these endings follows it.
ENDINGS = "com|org|net|edu|gov|info|io|co|uk|eu|de|fr|es"
A_DOT = rf"(?:the|an?|this|that|each|every)\s+dot\s+(?!(?:{ENDINGS})\b)"
AT = r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
DOT = r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+"
# What follows a plain "at" in an address: a host with any ending of letters after a disguised dot.
HOST = rf"(?!{A_DOT})(?:[a-z0-9-]+(?:{DOT}))+(?!(?:{WORD})\b)[a-z]{{2,}}\b"
DISGUISES = re.compile(
    rf"(?P<at>{AT}|\s+at\s+(?={HOST}))|(?P<dot>{DOT})"
    rf"|(?P<digits>(?:\bplus[\s-]+)?\b(?:{WORD})(?:[\s-]+(?:{WORD}))+\b|(?<=\bdot\s)(?:{WORD})\b|\b(?:{WORD})\b(?=\s+dot\b))|(?P<letter>[{re.escape(''.join(LOOKALIKES))}])", re.I)
# Part of every disguise but the letters, and quicker to look for.
HINT = re.compile(rf"[\[({{<]\s*(?:at|@|\.)\s*[\])}}>]|\bdot\b|\b(?:{WORD})[\s-]+(?:{WORD})\b", re.I)
FOREIGN = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's number, start, end) of all undisguised identifiers, in order."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    for stretch in NUMBERS.finditer(text):
        start, end = stretch.span()
        if end - start < 7:
            continue
        for m in ADDRESS.finditer(text, start, end):
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in CARD.finditer(text, start, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
        for m in PHONE.finditer(text, start, end):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((3, *m.span()))
    return sorted(found)


def rewritten(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and (start in it, start, end in the source, length) of each rewritten piece."""
    parts, changes, size, last = [], [], 0, 0
    for m in DISGUISES.finditer(text):
        if m["at"]:
            new = "@"
        elif m["dot"]:
            new = "."
        elif m["letter"]:
            new = LOOKALIKES.get(m[0], m[0])
        else:
            new = "".join(DIGIT_WORDS.get(w, "+") for w in re.split(r"[\s-]+", m[0].lower()))
        parts += text[last:m.start()], new
        size += m.start() - last
        changes.append((size, m.start(), m.end(), len(new)))
        size += len(new)
        last = m.end()
    return "".join([*parts, text[last:]]), changes


def in_latin(text: str) -> bool:
    try:
        return bool(text.isascii() or text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only show once disguises are rewritten, as spans of the source."""
    if (in_latin(text) or not FOREIGN.search(text)) and not HINT.search(text):
        return []
    clear, changes = rewritten(text)
    if not changes:
        return []
    starts = [c[0] for c in changes]

    def source(at: int, end: bool) -> int:
        i = bisect_right(starts, at) - 1
        if i < 0:
            return at + end
        begin, a, b, length = changes[i]
        if at < begin + length:
            return b if end else a
        return b + at - begin - length + end

    found = []
    for kind, start, end in plain_spans(clear):
        first = bisect_right(starts, start) - 1
        touched = (first >= 0 and start < starts[first] + changes[first][3]) or bisect_right(starts, end - 1) - 1 > first
        span = source(start, False), source(end - 1, True)
        if touched and not any(k == kind and a <= span[0] and span[1] <= b for k, a, b in plain):
            found.append((kind, *span))
    return found


SPANS = "array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>"


def all_spans(text: str) -> list[tuple[int, int, int, bool]]:
    plain = plain_spans(text)
    return sorted([(*s, True) for s in plain] + [(*s, False) for s in disguised_spans(text, plain)])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data in each row's whole text.

    Spans are in code points, the end exclusive, by kind and start; ``plain``
    tells those found without rewriting. A null or empty text has none. Null
    and repeated ids are kept, other columns dropped.
    """
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

    def run(batches):
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in all_spans(text)]
                     for text in text_strings(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return identified_texts(docs).mapInArrow(run, f"doc_id bigint, spans {SPANS}")


def masked(text: str) -> str:
    """The text with each identifier replaced by its kind in angle brackets."""
    parts, last = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b, _ in all_spans(text)):
        if start >= last:
            parts += text[last:start], f"<{KINDS[kind]}>"
        last = max(last, end)
    return "".join([*parts, text[last:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with personal data masked in ``text`` and
    ``n_chars``, where there is such a column, counted anew. A null text stays null."""
    ship_package(docs.sparkSession)
    names = docs.columns

    def run(batches):
        for batch in bounded_slices(batches):
            texts = [t if t is None else masked(t) for t in batch.column("text").to_pylist()]
            new = {"text": pa.array(texts, batch.column("text").type)}
            if "n_chars" in names:
                new["n_chars"] = pa.array([t if t is None else len(t) for t in texts], batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(names)], names)

    return docs.mapInArrow(run, docs.schema)
