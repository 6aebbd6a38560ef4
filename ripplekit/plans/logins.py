"""Authentication-log jobs: bursts of consecutive failed logins and a per-user report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.operators.components import components
from ripplekit.operators.scan import neighbours
from ripplekit.sources.tables import read_table, written


def consecutive_failures(spark: SparkSession, data_dir: str, within_ms: int = 10_000) -> DataFrame:
    """Three directly consecutive failures of one user within ``within_ms``.

    Adjacency is among all the user's events in (ts, seq) order, so nothing is
    filtered before the lookahead. Step predicates: ``== 'fail'``,
    ``endswith('fail')``, ``== 'fail'``. Matches may overlap.
    """
    events = read_table(spark, data_dir, "login_events").select("user_id", "event_type", "ip", "ts", "seq")
    ahead = neighbours(events, ["user_id"], ["ts", "seq"], ["event_type", "ip", "ts"], nxt=2)
    match = ((F.col("event_type") == "fail") & F.col("_next1.event_type").endswith("fail")
             & (F.col("_next2.event_type") == "fail")
             & (F.unix_micros("_next2.ts") - F.unix_micros("ts") < 1000 * within_ms))
    return ahead.where(match).select("user_id", F.col("ts").alias("first_ts"), F.col("_next2.ts").alias("last_ts"),
                                     F.col("ip").alias("ip1"), F.col("_next1.ip").alias("ip2"),
                                     F.col("_next2.ip").alias("ip3"))


def suspicious_logins(spark: SparkSession, data_dir: str, within_ms: int = 10_000) -> DataFrame:
    """Successful logins whose three directly preceding events are a burst of failures."""
    events = read_table(spark, data_dir, "login_events").select("user_id", "event_type", "ip", "ts", "seq")
    behind = neighbours(events, ["user_id"], ["ts", "seq"], ["event_type", "ts"], prev=3)
    burst = ((F.col("_prev3.event_type") == "fail") & F.col("_prev2.event_type").endswith("fail")
             & (F.col("_prev1.event_type") == "fail")
             & (F.unix_micros("_prev1.ts") - F.unix_micros("_prev3.ts") < 1000 * within_ms))
    return behind.where((F.col("event_type") == "success") & burst).select(
        "seq", "user_id", F.col("_prev3.ts").alias("first_failure_ts"), F.col("ts").alias("login_ts"), "ip")


def login_attack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: number of failure bursts, their time span and distinct source addresses."""
    return _attack_report(consecutive_failures(spark, data_dir))


def _attack_report(matches: DataFrame) -> DataFrame:
    per_user = matches.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("matches"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    ips = (matches.select("user_id", F.explode(F.array("ip1", "ip2", "ip3")).alias("ip"))
           .groupBy("user_id").agg(F.count_distinct("ip").alias("distinct_ips")))
    return per_user.join(ips, "user_id").select("user_id", "matches", "first_ts", "last_ts", "distinct_ips")


def attack_campaigns(spark: SparkSession, data_dir: str, within_ms: int = 10_000) -> DataFrame:
    """Users under attack, grouped where an address attacks several of them, also through other users.

    Each address links its users to the smallest of them, so one that attacks
    very many adds one link for each, not one for each pair.
    """
    attacks = written(consecutive_failures(spark, data_dir, within_ms)
                      .select("user_id", F.explode(F.array("ip1", "ip2", "ip3")).alias("ip")).distinct(), "attacks")
    links = (attacks.where("ip IS NOT NULL")
             .join(attacks.groupBy("ip").agg(F.min("user_id").alias("first_user")), "ip").select("user_id", "first_user"))
    campaigns = attacks.select("user_id").distinct().join(
        components(links).withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("root", "user_id").alias("campaign_id"))
    return campaigns.join(campaigns.groupBy("campaign_id").agg(F.count("*").alias("campaign_users")), "campaign_id").select(
        "user_id", "campaign_id", "campaign_users")
