"""Text-line jobs: word counts (final, running, windowed), token splitting,
row replication and a lateral join with a SQL table function.

Tokens follow the JVM's ``String.split`` rules (see
:func:`ripplekit.functions.text.jvm_split`); words are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.functions.text import jvm_split
from ripplekit.operators.scan import Running, running
from ripplekit.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def tokens(df: DataFrame, sep: str = " ", name: str = "word") -> DataFrame:
    """One row per token with its line's columns and 0-based ``pos``."""
    return df.select("*", F.posexplode(jvm_split("value", sep)).alias("pos", name))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines (partial counts per task, then per word)."""
    return tokens(lines(spark, data_dir)).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token in (seq, pos) order, the count of its word so far."""
    toks = tokens(lines(spark, data_dir)).select("seq", F.col("pos").cast("int").alias("pos"), "word")
    return running(toks, ["word"], ["seq", "pos"], [Running("running_count", "count")], chunk_col="seq")


def windowed_word_count(spark: SparkSession, data_dir: str, time_col: str = "arrived_at",
                        size: str = "5 seconds") -> DataFrame:
    """Word counts per tumbling window of the line's arrival time."""
    toks = tokens(lines(spark, data_dir))
    return (toks.groupBy(F.window(time_col, size).alias("w"), "word").agg(F.count(F.lit(1)).alias("word_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word",
                    "word_count"))


def split_tokens(spark: SparkSession, data_dir: str, sep: str = "_") -> DataFrame:
    """Each line split on ``sep`` into one row per token with its position."""
    return tokens(lines(spark, data_dir), sep, "token").select("seq", F.col("pos").cast("int").alias("pos"), "token")


def replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour words repeated by value: ``white`` once, ``black`` twice, others never."""
    toks = tokens(lines(spark, data_dir), " ", "token")
    times = F.when(F.col("token") == "white", 1).when(F.col("token") == "black", 2).otherwise(0)
    return (toks.where(times > 0)
            .select("seq", F.col("pos").cast("int").alias("pos"), F.explode(F.array_repeat("token", times)).alias("token")))


def register_split_words(spark: SparkSession, name: str = "split_words", sep: str = "#") -> str:
    """Register ``name(s)``: a SQL table function giving ``(word, length)`` per token
    of ``s`` split on ``sep`` (JVM rules), length in UTF-16 code units."""
    pat = "\\\\" + sep if not sep.isalnum() else sep
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS TABLE (word STRING, length INT)
        RETURN SELECT w AS word, CAST(octet_length(encode(w, 'UTF-16BE')) DIV 2 AS INT) AS length
        FROM (SELECT explode(CASE WHEN s = '' THEN array('')
                                  WHEN regexp_replace(s, '(?:{pat})+\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>)
                                  ELSE split(regexp_replace(s, '(?:{pat})+\\\\z', ''), '{pat}', -1) END) AS w)""")
    return name


def lateral_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL lateral join of every line with the ``split_words`` table function."""
    lines(spark, data_dir).createOrReplaceTempView("text_lines")
    fn = register_split_words(spark)
    return spark.sql(f"SELECT t.seq, t.value AS line, f.word, f.length FROM text_lines t, LATERAL {fn}(t.value) f")
