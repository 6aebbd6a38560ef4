"""Access-log jobs: ingest of raw server log lines, hot URLs, topic payloads."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.functions.pseudonyms import register_pseudonym
from ripplekit.operators.scan import neighbours
from ripplekit.operators.windows import sliding_top_n
from ripplekit.sources.lines import parse_access_lines, parse_response_lines
from ripplekit.sources.tables import read_table


def ingest_access_log(spark: SparkSession, data_dir: str, time_zone: str = "UTC", strict: bool = False,
                      rejects_path: str | None = None) -> DataFrame:
    """Typed request rows from raw access-log lines; bad lines go to ``rejects_path``."""
    parsed = parse_access_lines(read_table(spark, data_dir, "access_lines"), time_zone, strict)
    if rejects_path:
        parsed.write_rejects(rejects_path)
    return parsed.rows


def hot_urls(spark: SparkSession, data_dir: str, size_ms: int = 600_000, slide_ms: int = 5_000,
             n: int = 5) -> DataFrame:
    """Top ``n`` URLs by requests per sliding window (10 min every 5 s by default)."""
    requests = parse_access_lines(read_table(spark, data_dir, "access_lines")).rows.select("seq", "url", "ts")
    return sliding_top_n(requests, "url", size_ms, slide_ms, n, "request_count")


def response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_response_lines(read_table(spark, data_dir, "response_lines")).rows


def error_rate_report(spark: SparkSession, data_dir: str, size: str = "10 minutes") -> DataFrame:
    """Requests, client and server errors, and their share, per window and site section.

    A section is the first part of a URL's path. Every good line counts, however late.
    """
    section = F.substring_index(F.substring_index("url", "?", 1), "/", 2)
    counted = (response_rows(spark, data_dir).groupBy(F.window("ts", size).alias("w"), section.alias("section"))
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
                    F.count_if(F.col("status") >= 500).alias("server_errors")))
    return counted.select(F.col("w.start").alias("window_start"), "section", "requests", "client_errors", "server_errors",
                          ((F.col("client_errors") + F.col("server_errors")) / F.col("requests")).alias("error_rate"))


def traffic_volume(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Requests and bytes sent per client address and hour."""
    return (response_rows(spark, data_dir).groupBy(F.window("ts", size).alias("w"), "ip")
            .agg(F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_sent"))
            .select(F.col("w.start").alias("window_start"), "ip", "requests", "bytes_sent"))


# Sections that no visitor opens as a page.
NO_PAGES = ("/static", "/favicon.ico", "/robots.txt")


def page_flow(spark: SparkSession, data_dir: str, gap_s: int = 1_800, no_pages: tuple[str, ...] = NO_PAGES) -> DataFrame:
    """Where signed-in visitors go next within a visit, from each section of the site."""
    section = F.substring_index(F.substring_index("url", "?", 1), "/", 2)
    pages = (ingest_access_log(spark, data_dir).where("user_id NOT IN ('-', '')")
             .select("seq", "user_id", "ts", section.alias("section")).where(~F.col("section").isin(*no_pages)))
    steps = neighbours(pages, ["user_id"], ["ts", "seq"], ["section", "ts"], nxt=1)
    pause = F.unix_micros("_next1.ts") - F.unix_micros("ts")
    moves = (steps.where(pause <= gap_s * 1_000_000)
             .groupBy(F.col("section").alias("from_section"), F.col("_next1.section").alias("to_section"))
             .agg(F.count(F.lit(1)).alias("moves")))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_section")))


PSEUDONYM_SECRET_CONF = "spark.ripplekit.pseudonym.secret"


def pseudonymous_log(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Requests with a keyed pseudonym in place of the client's address, and without the user.

    The secret is given here or in ``spark.ripplekit.pseudonym.secret``.
    Without one, a random secret is used and forgotten, so that pseudonyms of
    different runs don't match.
    """
    secret = secret or spark.conf.get(PSEUDONYM_SECRET_CONF, None) or secrets.token_hex(32)
    ingest_access_log(spark, data_dir).createOrReplaceTempView("requests")
    return spark.sql(f"SELECT seq, {register_pseudonym(spark, secret)}(ip) AS client, ts, method, url FROM requests")


def topic_payload(spark: SparkSession, data_dir: str, brokers: str | None = None,
                  topic: str | None = None) -> DataFrame:
    """Raw access-log lines as unkeyed string messages, published when a broker is given."""
    payload = read_table(spark, data_dir, "access_lines").select("seq", "value")
    if brokers and topic:
        from ripplekit.sources.connectors import publish_to_topic
        publish_to_topic(payload, brokers, topic)
    return payload
