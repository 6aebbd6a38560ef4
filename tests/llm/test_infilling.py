"""Fill-in-the-middle texts against a plain version over made-up texts."""

import hashlib

import pytest

from ripplekit.llm import infilling

SCHEMA = "doc_id bigint, text string, form string, output string, draw0 string"
TEXTS = ["", None, " ", "a", "é漢😀b", "holds <P> itself", "ends in <", "<S", "two  words\nhere ", "no end\r\n" * 4_000,
         *(f"text {i} 漢字 about nothing, 😀 number {i}" for i in range(150))]


def plain(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, changed, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or changed % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text, text
    if order % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text
    return doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text


def test_equal_to_a_plain_version(spark):
    rows = [*enumerate(TEXTS), (None, "without an id"), (9, TEXTS[20]), (9, TEXTS[20])]
    docs = spark.createDataFrame([(*r, "f", "o", "d") for r in rows], SCHEMA)
    found = [tuple(r) for r in infilling.fill_in_middle(docs).collect()]
    assert sorted(found, key=str) == sorted((plain(*r) for r in rows), key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_words_stay_whole(spark):
    text = " one two\nthree  four five six seven "
    docs = spark.createDataFrame([(i, text, "f", "o", "d") for i in range(40)], SCHEMA)
    for row in infilling.fill_in_middle(docs, unit="word", rate=100, suffix_first=0).collect():
        assert row.restored == text and row.n_units == 8
        first, second = row.prefix_chars, row.prefix_chars + row.middle_chars
        assert all(at in (0, len(text)) or text[at - 1].isspace() and not text[at].isspace() for at in (first, second))


def test_unknown_unit():
    import pyarrow as pa
    with pytest.raises(ValueError):
        infilling.split_units(pa.array(["a"], pa.large_string()), "page")
