"""Removal of passages that repeat across a corpus, line by line and clause by clause.

A text is cut into units at line breaks and behind punctuation marks. A unit
counts in lower case, with white space joined. Units are compared by a 128-bit
digest; of equal ones the earliest, by ``doc_id`` and position, stays. Of the
others, those that stand next to each other make up a repeated passage, which
goes if it is long enough; shorter ones, such as a common phrase, are chance.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplekit.llm.texts import bounded_slices, identified_texts, text_strings, written
from ripplekit.session import ship_package

PASSAGE_WORDS = 20
unit_borders = re.compile(r"\n|(?<=[.?!,;:])\s").finditer


def text_units(docs: DataFrame) -> DataFrame:
    """Every unit that isn't blank: ``doc_id``, ``start`` and ``end`` in code points
    (with the white space behind it) and ``digest``. There are many, so they hold no more."""
    ship_package(docs.sparkSession)
    names = ["doc_id", "start", "end", "digest"]

    def run(batches):
        for batch in bounded_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_strings(batch)):
                start = 0
                for end in [*(border.end() for border in unit_borders(text)), len(text)]:
                    if words := text[start:end].lower().split():
                        rows.append((doc_id, start, end, xxhash.xxh3_128_digest(" ".join(words))))
                    start = end
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "digest" else pa.int64()) for c, n in zip(columns, names)], names)

    return identified_texts(docs).mapInArrow(run, "doc_id bigint, start bigint, `end` bigint, digest binary")


def passages(text: str, units: list[dict], least_words: int) -> list[dict]:
    """Those of a text's repeated units that lie in runs of neighbours with at least ``least_words`` words."""
    kept, run = [], []
    for unit in [*units, None]:
        if run and (unit is None or not text[run[-1]["end"]:unit["start"]].isspace() and run[-1]["end"] < unit["start"]):
            if sum(len(text[u["start"]:u["end"]].split()) for u in run) >= least_words:
                kept += run
            run = []
        run.append(unit)
    return kept


def remove_repeated_lines(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents that lose passages: ``doc_id``, remaining ``text`` and ``removed``.

    ``removed`` lists ``start`` and ``end`` of each unit in the original text
    and ``kept_in``, the document whose earliest copy stays. All units are
    compared; ``passage_words`` says from how many words on neighbouring
    repeated units are a repeated passage (1: every repeated unit goes). Blank
    lines stay. Rows without a ``doc_id`` have no rank and are left alone, as
    are null and empty texts. Rows that share an id count as one document;
    other columns are dropped.
    """
    units = written(text_units(docs.where("doc_id IS NOT NULL")), "units")
    # Written on its own, so that the join below may split a unit with very many copies.
    firsts = written(units.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies"))
                     .where("copies > 1").select("digest", "first"), "first-units")
    repeated = (units.join(firsts, "digest").where("doc_id <> first.doc_id OR start <> first.start").groupBy("doc_id")
                .agg(F.sort_array(F.collect_set(F.struct("start", "end", F.col("first.doc_id").alias("kept_in"))))
                     .alias("repeated")))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kept_in", pa.int64())]))

    def run(batches):
        for batch in bounded_slices(batches):
            ids, texts, removed = [], [], []
            for doc_id, text, units in zip(batch.column("doc_id").to_pylist(), text_strings(batch), batch.column("repeated").to_pylist()):
                parts, last = [], 0
                if own := passages(text, units, passage_words):
                    for unit in own:
                        parts.append(text[last:unit["start"]])
                        last = unit["end"]
                    ids.append(doc_id)
                    texts.append("".join([*parts, text[last:]]))
                    removed.append(own)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(removed, spans)],
                                             ["doc_id", "text", "removed"])

    return (identified_texts(docs).join(repeated, "doc_id")
            .mapInArrow(run, "doc_id bigint, text string, removed array<struct<start:bigint,`end`:bigint,kept_in:bigint>>"))
