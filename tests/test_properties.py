"""Property tests: string rules against plain-Python models over generated inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ripplekit.functions.text import jvm_hash_sql, jvm_split, utf16_length


def java_split(s: str, sep: str) -> list[str]:
    """String.split on a literal separator: trailing empty strings removed,
    and a string without any separator gives itself."""
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_hash(s: str, factor: int) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    h = (h * factor) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


TEXT = st.text(alphabet=st.sampled_from([" ", "_", "#", "a", "b", "é", "中", "😀"]), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_split_length_and_hash_match_models(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select("i", *[jvm_split("v", sep).alias(f"s{k}") for k, sep in enumerate([" ", "_", "#"])],
                    utf16_length("v").alias("n"), F.expr(jvm_hash_sql("v", 10)).alias("h")).collect()
    for row in got:
        v = values[row.i]
        assert [row.s0, row.s1, row.s2] == [java_split(v, " "), java_split(v, "_"), java_split(v, "#")]
        assert row.n == len(v.encode("utf-16-be")) // 2
        assert row.h == java_hash(v, 10)


def test_groups_that_span_batches_come_once(spark):
    from ripplekit.operators.state import scan_groups
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = [(k, i) for k, n in ((None, 7), ("a", 5), ("b", 1), ("c", 4)) for i in range(n)]
    spark.conf.set(setting, "2")
    try:
        df = spark.createDataFrame(rows, "k string, n bigint").coalesce(1)
        found = scan_groups(df, ["k"], ["n"], lambda key, g: [(g["k"].iloc[0], len(g), list(g["n"]) == sorted(g["n"]))],
                            "k string, size bigint, sorted boolean", ["k", "size", "sorted"]).collect()
    finally:
        spark.conf.unset(setting)
    assert {tuple(r) for r in found} == {(None, 7, True), ("a", 5, True), ("b", 1, True), ("c", 4, True)} and len(found) == 4
