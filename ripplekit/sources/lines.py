"""Parsing raw text lines (files, sockets, message topics) into typed event rows.

Every parser returns a :class:`Parsed` pair: typed rows and the rejected lines
with their arrival number, so a dirty line never fails the job unless
``strict=True`` is asked for. Schemas are declared, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplekit.functions.text import integer_text, jvm_field_count_at_least

# Largest epoch-seconds value a Spark timestamp can hold (microsecond storage).
_MAX_EPOCH_SECONDS = 9_223_372_036_854


@dataclass
class Parsed:
    rows: DataFrame
    rejects: DataFrame

    def write_rejects(self, path: str, mode: str = "append") -> None:
        """Persist the rejected lines (seq, value) for later inspection."""
        self.rejects.write.mode(mode).parquet(path)


def _epoch_to_timestamp(v: Column, unit: str) -> tuple[Column, Column]:
    if unit in ("s", "seconds"):
        ok = v.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
        return ok, F.timestamp_seconds(F.when(ok, v))
    if unit in ("ms", "millis", "milliseconds"):
        ok = v.between(-_MAX_EPOCH_SECONDS * 1000, _MAX_EPOCH_SECONDS * 1000)
        return ok, F.timestamp_millis(F.when(ok, v))
    raise ValueError(f"unknown time unit {unit!r}")


def _split_good_bad(lines: DataFrame, fields: Column, good: Column, typed: list[Column],
                    keep: list[str], strict: bool) -> Parsed:
    # The split goes through a generator so the optimizer cannot copy it into
    # every predicate and output column: each line is split exactly once.
    staged = lines.select(*[F.col(c) for c in keep], F.col("value"),
                          F.inline(F.array(F.struct(fields.alias("_f")))))
    flagged = staged.select("*", F.coalesce(good, F.lit(False)).alias("_good"))
    if strict:
        flagged = flagged.withColumn(
            "_good", F.when(F.col("_good"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("bad input line, seq "), F.col("seq").cast("string")))))
    rows = flagged.where("_good").select(*typed)
    rejects = flagged.where(~F.col("_good")).select("seq", "value")
    return Parsed(rows, rejects)


def parse_behaviour_lines(lines: DataFrame, unit: str = "seconds", strict: bool = False) -> Parsed:
    """``user_id,item_id,category_id,behaviour,epoch`` lines into user-behaviour rows.

    Fields split as the JVM does (trailing empty fields dropped); at least five
    fields, the rest ignored. Numeric fields must be plain base-10 integers in
    range; the behaviour is kept as it is. Dropping trailing empty fields never
    changes the first five when the fifth is a number, so a plain split that
    keeps them is enough, and the line is split once.
    """
    f = F.col("_f")
    user_id, item_id = integer_text(F.get(f, 0)), integer_text(F.get(f, 1))
    category_id, epoch = integer_text(F.get(f, 2), "int"), integer_text(F.get(f, 4))
    ts_ok, ts = _epoch_to_timestamp(epoch, unit)
    good = (user_id.isNotNull() & item_id.isNotNull() & category_id.isNotNull() & epoch.isNotNull() & ts_ok)
    typed = [F.col("seq"), user_id.alias("user_id"), item_id.alias("item_id"),
             category_id.alias("category_id"), F.get(f, 3).alias("behaviour"), ts.alias("ts")]
    return _split_good_bad(lines, F.split("value", ",", -1), good, typed, ["seq"], strict)


ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def _request(f: Column, time_zone: str) -> tuple[Column, list[Column]]:
    """Whether a log line's fields are a request, and its typed columns."""
    raw_time = F.get(f, 3)
    shaped = raw_time.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    ts = F.when(shaped, F.try_to_timestamp(F.concat(raw_time, F.lit(" " + time_zone)),
                                           F.lit(ACCESS_TIME_FORMAT + " VV")))
    typed = [F.col("seq"), F.get(f, 0).alias("ip"), F.get(f, 2).alias("user_id"), ts.alias("ts"),
             F.get(f, 5).alias("method"), F.get(f, 6).alias("url")]
    return ts.isNotNull() & jvm_field_count_at_least(f, 7), typed


def parse_access_lines(lines: DataFrame, time_zone: str = "UTC", strict: bool = False) -> Parsed:
    """``ip - user dd/MM/yyyy:HH:mm:ss zone METHOD url [protocol]`` lines into requests.

    Fields are split on single spaces (JVM rules). The time must be a real
    date and time in ``time_zone`` written with exactly two-digit day, month,
    hour, minute and second and a four-digit year. Fields 2, 5 and after 7 are
    ignored.
    """
    good, typed = _request(F.col("_f"), time_zone)
    return _split_good_bad(lines, F.split("value", " ", -1), good, typed, ["seq"], strict)


def parse_response_lines(lines: DataFrame, time_zone: str = "UTC", strict: bool = False) -> Parsed:
    """Access-log lines that go on with ``protocol status bytes``, further fields ignored.

    The status must lie between 100 and 599. ``bytes`` has at most 12 digits;
    ``-`` stands for a response without a body and becomes null.
    """
    f = F.col("_f")
    good, typed = _request(f, time_zone)
    status, size = F.get(f, 8), F.get(f, 9)
    good = good & status.rlike(r"\A[1-5][0-9]{2}\z") & size.rlike(r"\A(-|[0-9]{1,12})\z")
    typed += [status.try_cast("int").alias("status"), size.try_cast("bigint").alias("bytes")]
    return _split_good_bad(lines, F.split("value", " ", -1), good, typed, ["seq"], strict)


def parse_keyed_lines(lines: DataFrame, unit: str = "seconds", strict: bool = False) -> Parsed:
    """``key epoch`` socket lines into keyed, time-stamped rows (further fields ignored)."""
    f = F.col("_f")
    epoch = integer_text(F.get(f, 1))
    ts_ok, ts = _epoch_to_timestamp(epoch, unit)
    good = epoch.isNotNull() & ts_ok
    keep = ["seq", "arrived_at"] if "arrived_at" in lines.columns else ["seq"]
    typed = [F.col("seq"), F.get(f, 0).alias("key"), ts.alias("ts")]
    if "arrived_at" in keep:
        typed.append(F.col("arrived_at"))
    return _split_good_bad(lines, F.split("value", " ", -1), good, typed, keep, strict)


CSV_BEHAVIOUR_SCHEMA = "user_id bigint, item_id bigint, category_id int, behaviour string, epoch_s bigint"


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Each line as one headerless five-column CSV record with the declared
    behaviour schema; records of another width or with a bad number are dropped.
    Spark's CSV reader turns an empty field into null, and so does this."""
    f = F.split(F.col("value"), ",", -1)
    user_id, item_id = integer_text(F.get(f, 0)), integer_text(F.get(f, 1))
    category_id, epoch = integer_text(F.get(f, 2), "int"), integer_text(F.get(f, 4))
    behaviour = F.get(f, 3)
    good = ((F.size(f) == 5) & user_id.isNotNull() & item_id.isNotNull() & category_id.isNotNull()
            & epoch.isNotNull())
    return (lines.where(good)
            .select(user_id.alias("user_id"), item_id.alias("item_id"), category_id.alias("category_id"),
                    F.when(behaviour != "", behaviour).alias("behaviour"), epoch.alias("epoch_s")))


def register_csv_table(spark, source, name: str, schema: str = CSV_BEHAVIOUR_SCHEMA) -> DataFrame:
    """Register a headerless CSV source under ``name`` for SQL and return ``SELECT *``.

    ``source`` is a DataFrame of raw lines (a ``value`` column) or a path (or
    list of paths) of CSV files, read as lines. Each line is parsed with the
    declared schema and malformed records are dropped by the parser itself,
    so every query on the view agrees: the CSV reader's own drop mode is not
    used, because with column pruning a ``count(*)`` would skip parsing and
    count malformed records too.
    """
    if schema != CSV_BEHAVIOUR_SCHEMA:
        raise ValueError("only the behaviour record schema is declared")
    lines = source if isinstance(source, DataFrame) else spark.read.text(source)
    table = parse_csv_records(lines)
    table.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")


def _file_lines(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def numbered_lines(lines: DataFrame, first: int = 0) -> DataFrame:
    """``file, block, value`` rows as ``(seq, value)``, numbered from ``first`` on by file name and line.

    Row numbers grow within a file's splits; a table with one row per split
    tells how many lines stand before each.
    """
    placed = lines.withColumn("row", F.monotonically_increasing_id())
    splits = placed.groupBy("file", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "block", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("start"))
    return placed.join(starts, ["file", "block"]).select((F.col("row") - F.col("first") + F.col("start") + first).alias("seq"), "value")


def text_lines(spark, path: str) -> DataFrame:
    """Lines of text files as ``(seq, value)``, numbered by file name and line.
    Only a line feed ends a line; carriage returns, blanks and empty lines stay."""
    return numbered_lines(_file_lines(spark.read.text(path, lineSep="\n")))


def text_line_stream(spark, path: str) -> DataFrame:
    """Lines of a growing folder of text files as ``(file, block, value)``, for ``numbered_lines`` in each micro-batch."""
    return _file_lines(spark.readStream.text(path, lineSep="\n"))
