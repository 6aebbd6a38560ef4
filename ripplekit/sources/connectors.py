"""Sinks for message topics, relational tables, search indexes and key-value hashes.

Only the relational sink can be exercised end to end without external
services (through an embedded database); the others build the exact payload
DataFrame and hand it to Spark's connector or to a client the caller provides.
Connection settings are always parameters or session settings, never code.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings consulted when a job is not given connection parameters.
JDBC_URL_CONF = "spark.ripplekit.jdbc.url"
JDBC_USER_CONF = "spark.ripplekit.jdbc.user"
JDBC_PASSWORD_CONF = "spark.ripplekit.jdbc.password"
# Embedded in-memory database used when no URL is configured (one JVM only).
EMBEDDED_JDBC_URL = "jdbc:derby:memory:ripplekit;create=true"


def publish_to_topic(payload: DataFrame, brokers: str, topic: str, checkpoint: str | None = None):
    """Write the ``value`` column (and ``key`` if present) to a Kafka topic."""
    out = payload.select(*(["key"] if "key" in payload.columns else []), F.col("value").cast("string"))
    writer = (out.writeStream if out.isStreaming else out.write).format("kafka").option(
        "kafka.bootstrap.servers", brokers).option("topic", topic)
    if out.isStreaming:
        return writer.option("checkpointLocation", checkpoint).start()
    writer.save()
    return None


def read_topic(spark: SparkSession, brokers: str, topic: str, group_id: str | None = None,
               starting_offsets: str = "latest") -> DataFrame:
    """Lines from a Kafka topic as ``(seq, value)``; ``seq`` orders by partition and offset.

    A streaming query resumes from the offsets in its checkpoint and starts at
    ``starting_offsets`` only when none are stored.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    raw = reader.load()
    return raw.select((F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
                      F.col("value").cast("string").alias("value"))


def jdbc_settings(spark: SparkSession, url: str | None, user: str | None, password: str | None):
    url = url or spark.conf.get(JDBC_URL_CONF, None) or EMBEDDED_JDBC_URL
    props = {}
    user = user or spark.conf.get(JDBC_USER_CONF, None)
    password = password or spark.conf.get(JDBC_PASSWORD_CONF, None)
    if user:
        props["user"] = user
    if password:
        props["password"] = password
    if url.startswith("jdbc:derby:"):
        props["driver"] = "org.apache.derby.jdbc.EmbeddedDriver"
    return url, props


def append_to_table(rows: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000) -> None:
    """Append rows to a database table with batched inserts; nothing is updated or deleted."""
    rows.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties)


@contextmanager
def _transaction(spark: SparkSession, url: str, properties: dict) -> Iterator:
    """A database connection of Spark's driver whose statements take effect together, or not at all."""
    jvm = spark._jvm
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    settings = jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def append_batch_once(rows: DataFrame, batch_id: int, job: str, url: str, table: str, properties: dict) -> bool:
    """Append a micro-batch of ``job`` to a database table, unless it is there already.

    The tasks write to a new staging table. One transaction then copies it to
    ``table`` within the database and notes the batch in ``<table>_batches``,
    so a failure at any point leaves all of the batch or nothing. A repeated
    task may stage its rows twice, so they are numbered, and one copy of each
    number counts; ``rows`` must be the same when read again. A driver that dies half-way
    leaves its staging table behind. Returns whether rows were added.
    """
    spark = rows.sparkSession
    ledger, staging = f"{table}_batches", f"{table}_{uuid.uuid4().hex[:12]}"
    append_to_table(rows.limit(0), url, table, properties)  # made if it is missing
    (spark.createDataFrame([], "job string, batch bigint").write.option("createTableColumnTypes", "job VARCHAR(1000)")
     .jdbc(url, ledger, mode="append", properties=properties))
    with _transaction(spark, url, properties) as connection:
        quote = connection.getMetaData().getIdentifierQuoteString().strip()
        known = connection.prepareStatement(f"SELECT 1 FROM {ledger} WHERE {quote}job{quote} = ? AND {quote}batch{quote} = ?")
        known.setString(1, job)
        known.setLong(2, batch_id)
        if known.executeQuery().next():
            return False
    # Unlike uuid(), the method is called anew when a task is repeated.
    copy = F.xxhash64(F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID")))
    numbered = rows.withColumns({"row_no": F.monotonically_increasing_id(), "row_copy": copy})
    numbered.write.jdbc(url, staging, mode="errorifexists", properties=properties)
    columns = ", ".join(f"{quote}{c}{quote}" for c in rows.columns)
    number, copy = f"{quote}row_no{quote}", f"{quote}row_copy{quote}"
    try:
        with _transaction(spark, url, properties) as connection:
            connection.createStatement().executeUpdate(f"CREATE INDEX {staging}_no ON {staging} ({number}, {copy})")
            connection.createStatement().executeUpdate(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} staged WHERE NOT EXISTS (SELECT 1 FROM {staging} "
                f"other WHERE other.{number} = staged.{number} AND other.{copy} < staged.{copy})")
            note = connection.prepareStatement(f"INSERT INTO {ledger} ({quote}job{quote}, {quote}batch{quote}) VALUES (?, ?)")
            note.setString(1, job)
            note.setLong(2, batch_id)
            note.executeUpdate()
    finally:
        with _transaction(spark, url, properties) as connection:
            connection.createStatement().executeUpdate(f"DROP TABLE {staging}")
    return True


def bulk_bodies(documents: DataFrame, index: str, doc_type: str, batch_size: int = 2) -> DataFrame:
    """Group documents into bulk-request bodies of ``batch_size`` documents each.

    Each body is newline-delimited JSON: an action line followed by the
    document, per document. Documents are grouped inside each task, so no data
    moves. A column ``document_id`` gives each document an id of its own, so
    that one sent again replaces itself; without it the index makes up ids.
    """
    columns = [c for c in ("document_id", "document") if c in documents.columns]

    def action(document_id: str | None = None) -> str:
        named = {} if document_id is None else {"_id": document_id}
        return json.dumps({"index": {"_index": index, "_type": doc_type, **named}})

    def chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        bodies: list[str] = []
        for pdf in batches:
            for *document_id, doc in pdf.itertuples(index=False):
                pending.append(f"{action(*document_id)}\n{doc}\n")
                if len(pending) == batch_size:
                    bodies.append("".join(pending))
                    pending = []
            if bodies:
                yield pd.DataFrame({"body": bodies})
                bodies = []
        if pending:
            yield pd.DataFrame({"body": ["".join(pending)]})

    return documents.select(*columns).mapInPandas(chunk, "body string")


def send_bodies(bodies: DataFrame, post: Callable[[str], None]) -> None:
    """Send every body with ``post`` (for example an HTTP POST to ``/_bulk``), per task."""

    def run(rows):
        for row in rows:
            post(row.body)

    bodies.foreachPartition(run)


def upsert_hash(entries: DataFrame, client_factory: Callable[[], object]) -> None:
    """``HSET hash field value`` for every row of ``(hash, field, value)`` with a
    client made once per task (for example a Redis connection)."""

    def run(rows):
        client = client_factory()
        try:
            for row in rows:
                client.hset(row["hash"], row["field"], row["value"])
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    entries.foreachPartition(run)
