"""Sources, changelog sinks and the run loop shared by the streaming jobs."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripplekit.session import scratch_dir

BATCH = "batch_id"


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a growing stream of Parquet files: ``<data_dir>/<name>.parquet``
    as one file or as a folder that new files are added to. A micro-batch reads
    all new files, or as many as ``spark.ripplekit.stream.maxFilesPerBatch`` allows."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    source = path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    most = spark.conf.get("spark.ripplekit.stream.maxFilesPerBatch", None)
    return (reader.option("maxFilesPerTrigger", most) if most else reader).parquet(source)


@dataclass(frozen=True)
class Changelog:
    """A folder of micro-batch outputs, ``<root>/<name>/batch_id=<n>``."""

    root: str
    name: str

    @property
    def path(self) -> str:
        return os.path.join(self.root, self.name)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.path, f"{BATCH}={batch_id}"))

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(os.path.join(self.path, f"{BATCH}={batch_id}"))

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("basePath", self.path).parquet(os.path.join(self.path, f"{BATCH}=*"))

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """The last emitted row per key (an update-mode result as a table)."""
        rows = self.rows(spark)
        w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
        return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", BATCH)


class TimedRows:
    """A stream's rows, stored once by micro-batch beside its checkpoint, for jobs that need them until event time has passed.

    ``time`` is a bigint column. A small table for each micro-batch names the
    earlier ones that still hold rows needed, with their largest times, so
    others are not read again. A micro-batch that is handed over again replaces its files.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, name: str, time: str):
        self.spark, self.time = spark, time
        self.log, self.held = Changelog(run.checkpoint, name), Changelog(run.checkpoint, f"{name}_held")

    def add(self, batch: DataFrame, batch_id: int, reach: int) -> tuple[int | None, int | None]:
        """Store a micro-batch; return the largest time before it and with it.

        Rows more than ``reach`` behind the largest time before it are no longer needed.
        """
        held = [tuple(r) for r in self.held.batch(self.spark, batch_id - 1).collect()] if batch_id else []
        before = max((last for _, last in held if last is not None), default=None)
        self.log.write(batch, batch_id)
        own = self.log.batch(self.spark, batch_id).agg(F.max(self.time)).first()[0]
        kept = [(n, last) for n, last in held if last is not None and last >= before - reach] + [(batch_id, own)]
        self.held.write(self.spark.createDataFrame(kept, "batch bigint, last bigint").coalesce(1), batch_id)
        return before, max((last for last in (before, own) if last is not None), default=None)

    def rows(self, batch_id: int) -> DataFrame:
        """Rows of all micro-batches up to this one that are still needed."""
        held = self.held.batch(self.spark, batch_id).collect()
        return self.spark.read.parquet(*[os.path.join(self.log.path, f"{BATCH}={r.batch}") for r in held])

    def end(self) -> tuple[int, int | None]:
        """The last micro-batch and the largest time."""
        last = self.held.rows(self.spark).agg(F.max(BATCH)).first()[0]
        return last, self.held.batch(self.spark, last).agg(F.max("last")).first()[0]


@dataclass
class StreamRun:
    root: str
    checkpoint: str

    def changelog(self, name: str) -> Changelog:
        return Changelog(self.root, name)


def new_run(spark: SparkSession, job: str, checkpoint: str | None = None, output: str | None = None) -> StreamRun:
    """Folders for one run: the changelog root and the checkpoint (resumed when given)."""
    root = output or scratch_dir(spark, f"{job}-out")
    return StreamRun(root, checkpoint or os.path.join(root, "_checkpoint"))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """State of one's own needs the RocksDB state store; a query started in here records it in its checkpoint."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(setting, None)
    spark.conf.set(setting, ROCKSDB)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous)


def clock_ticks(rows: DataFrame) -> DataFrame:
    """The same stream with a second source that adds no rows but has news for every micro-batch.

    A query that was stopped between two micro-batches starts the next one only
    when a source has news. Without ticks its timers would wait for new rows.
    """
    ticks = rows.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load().where("value < 0")
    return rows.unionByName(ticks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]))


def run_until_idle(query_df: DataFrame, run: StreamRun, sinks, interval: str = "1 second",
                   timeout_s: float | None = None) -> StreamingQuery:
    """Run a query with timers of the clock: a micro-batch every ``interval``, with
    or without new rows, until no input is left and nothing waits in its state.

    The query's first source has its rows, another one is ``clock_ticks``.
    """
    query = (query_df.writeStream.outputMode("append").foreachBatch(sinks).option("checkpointLocation", run.checkpoint)
             .trigger(processingTime=interval).start())
    ends = time.monotonic() + timeout_s if timeout_s else float("inf")
    try:
        while query.isActive:
            last = query.lastProgress
            state = last["stateOperators"] if last else []
            if state and not last["sources"][0]["numInputRows"] and not sum(s["numRowsTotal"] for s in state):
                break
            if time.monotonic() > ends:
                raise TimeoutError(f"input not processed within {timeout_s} seconds")
            time.sleep(0.1)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_until_caught_up(query_df: DataFrame, run: StreamRun, sinks, mode: str = "update",
                        timeout_s: float | None = None, trigger: dict | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start the query with ``foreachBatch(sinks)`` and wait until the available
    input is processed (``availableNow``) or ``trigger`` is used instead.

    A new query keeps its state in ``state_partitions`` partitions (default:
    twice the cluster's parallelism); a resumed one keeps the number stored
    in its checkpoint. With ``timeout_s``, a query that is not done by then is
    stopped and a ``TimeoutError`` raised, so that no partial result passes for
    the whole; started again on its checkpoint, it goes on from there.
    """
    spark = query_df.sparkSession
    writer = (query_df.writeStream.outputMode(mode).foreachBatch(sinks)
              .option("checkpointLocation", run.checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    parts = state_partitions or 2 * spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() or True
    if not finished:
        query.stop()
        raise TimeoutError(f"input not processed within {timeout_s} seconds")
    if query.exception() is not None:
        raise query.exception()
    return query
