"""Secrets in texts, told apart by how widely each value is copied.

Three patterns find candidates. Each distinct value's hash is then counted over
the whole corpus: in how many documents, and from how many sources, it stands.
A value that many sources share is a copied example; one that a single source
owns looks live. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplekit.llm.texts import written

# Kind, pattern, group that holds the value, least characters in it. The last
# two patterns take whole runs, so a lower bound in them drops the same matches.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}+", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
)
EXAMPLE_OWNERS = 3


def pattern_spans(text: Column, number: int) -> Column:
    """All matches of a pattern as (start, kind's number, kind, end, hash of the value).

    Matches and the texts between them alternate, so their lengths add up to
    the offsets.
    """
    kind, pattern, group, least = PATTERNS[number]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("between"), matches.alias("match"), values.alias("value"))
    none = F.expr("CAST(array() AS array<struct<start:bigint,number:int,kind:string,end:bigint,value:bigint>>)")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.char_length(item["between"])
        end = start + F.char_length(item["match"])
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.xxhash64(item["value"]).alias("value"))
        return F.struct(F.coalesce(end, start).cast("bigint").alias("at"),
                        F.when(F.char_length(item["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), step)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of secrets in each row's whole text, each with its ownership.

    A span has ``start``, ``kind``, ``end`` (code points, exclusive), the
    numbers of ``documents`` and ``owners`` (sources) that hold its value, and
    ``live``: fewer than ``EXAMPLE_OWNERS`` sources hold it. Spans are ordered
    by start, then kind. A null or empty text has none; rows without a source
    share one; null and repeated ids are kept and count as rows; other columns
    are dropped.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    spans = F.array_sort(F.concat(*[pattern_spans(F.col("text"), i) for i in range(len(PATTERNS))]))
    found = written(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", spans.alias("spans")), "secrets")
    each = found.select("row", "source", F.explode("spans").alias("span"))
    owned = (each.select("row", "source", "span.value").distinct().groupBy("value", "source").agg(F.count("*").alias("documents"))
             .groupBy("value").agg(F.sum("documents").alias("documents"), F.count("*").alias("owners")))
    span = F.struct("span.start", "span.number", "span.kind", "span.end", "documents", "owners",
                    (F.col("owners") < EXAMPLE_OWNERS).alias("live"))
    told = (each.select("row", "span", F.col("span.value").alias("value")).join(owned, "value")
            .groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("told")))
    return found.select("row", "doc_id").join(told, "row", "left").select("doc_id", F.coalesce("told", F.array()).alias("spans"))
