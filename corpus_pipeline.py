"""A document corpus cleaned stage by stage, and encoded at its end.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next begins, so a stage never repeats earlier
work and a failed run can go on from the last written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripplekit.llm import chunked_bpe, language, leaked_items, personal_data, simhash
from ripplekit.llm.texts import written
from ripplekit.sources.tables import read_table


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in a missing ``lang``, correct a wrong one."""
    return language.with_language(docs, language.fit_language_model(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return leaked_items.without_leaked_items(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask e-mail and network addresses, card and phone numbers."""
    return personal_data.mask_personal_data(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return chunked_bpe.encode_and_decode(docs)


STAGES = [
    ("language", in_a_language),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
