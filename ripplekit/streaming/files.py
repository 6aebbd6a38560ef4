"""Raw lines from a growing folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.sources.lines import numbered_lines, parse_behaviour_lines, text_line_stream
from ripplekit.streaming.runtime import new_run, run_until_caught_up


def ingest_behaviour_stream(spark: SparkSession, path: str, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Typed rows of the behaviour lines in a folder that new text files are added to.

    ``line_no`` counts all lines, good and bad, from 1 on, and goes on over
    micro-batches and restarts. Lines that don't parse go to the changelog
    ``rejects`` with their number. File names must sort in the order of
    arrival: a file that sorts before one already read would need numbers that
    are taken, so it ends the job with an error.
    """
    run = new_run(spark, "ingest_behaviour", checkpoint, output)
    rows, rejects, totals = (run.changelog(name) for name in ("rows", "rejects", "totals"))

    def sinks(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        found = batch.agg(F.count(F.lit(1)).alias("lines"), F.min("file").alias("first_file"), F.max("file").alias("last_file")).first()
        lines, last_file = totals.batch(spark, batch_id - 1).first() if batch_id else (0, None)
        if last_file and found["first_file"] and found["first_file"] <= last_file:
            raise ValueError(f"{found['first_file']} arrived after {last_file}, but sorts before it")
        parsed = parse_behaviour_lines(numbered_lines(batch, lines + 1))
        rows.write(parsed.rows.withColumnRenamed("seq", "line_no"), batch_id)
        rejects.write(parsed.rejects.withColumnRenamed("seq", "line_no"), batch_id)
        totals.write(spark.createDataFrame([(lines + found["lines"], found["last_file"] or last_file)], "lines bigint, last_file string"), batch_id)
        batch.unpersist()

    # All new files go into one micro-batch, in the order of their names.
    run_until_caught_up(text_line_stream(spark, path), run, sinks, mode="append")
    return rows.rows(spark).drop("batch_id")
