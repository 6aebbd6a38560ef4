"""The text operators applied to the tables of a data folder.

Each function reads whole tables and derives compact columns, such as digests
and counts, from its operator's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.llm import (chunked_bpe, infilling, language, leaked_items, minhash, personal_data, piece_counts,
                           repeated_lines, secret_owners, simhash, token_shards, vector_links)
from ripplekit.llm.texts import scratch_path
from ripplekit.sources.tables import read_table


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of all documents and of their blends with the next one."""
    return minhash.fingerprint_with_next(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and digests of each document's tokens, and of the text they decode to."""
    coded = chunked_bpe.encode_and_decode(read_table(spark, data_dir, "documents"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data; counts and digest leave out disguised ones."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    return found.select("doc_id", *[_counted(plain, kind) for kind in personal_data.KINDS],
                        F.sha2(_joined(plain), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that repeat lines of earlier ones, without those lines."""
    return repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of unigram tokens."""
    return piece_counts.count_pieces(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of them look live."""
    found = secret_owners.find_secrets(read_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    return found.select("doc_id", *[_counted(spans, kind) for kind, *_ in secret_owners.PATTERNS],
                        F.sha2(_joined(spans), 256).alias("base_sha256"), _joined(spans).alias("spans"),
                        F.size(F.filter(spans, lambda s: s["live"])).cast("bigint").alias("n_live"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place and checksum in compressed token files, as read back from them."""
    path = scratch_path(spark, "token-shards")
    token_shards.write_token_shards(read_table(spark, data_dir, "documents"), path)
    stored = token_shards.read_token_shards(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    return leaked_items.find_leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by models that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    found = language.predict_languages(docs, language.fit_language_model(docs))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was cut for infilling; digests of the result and of the text restored from it."""
    cut = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates, and its group."""
    return vector_links.vector_groups(read_table(spark, data_dir, "embeddings"))
