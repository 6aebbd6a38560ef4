"""Raw text sources and sink payloads."""

import json
import os
import tempfile

from ripplekit.sources.connectors import bulk_bodies
from ripplekit.sources.lines import parse_behaviour_lines, text_lines


def test_text_file_lines_parse_with_rejects(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    # Made-up behaviour lines, one of them malformed.
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("7,42,3,pv,1714960000\nuser_id,item_id,category_id,behaviour,ts\n8,43,3,buy,1714960001,,\n")
    parsed = parse_behaviour_lines(text_lines(spark, folder))
    rows = sorted(tuple(r) for r in parsed.rows.select("user_id", "item_id", "behaviour").collect())
    assert rows == [(7, 42, "pv"), (8, 43, "buy")]
    assert [r.value for r in parsed.rejects.collect()] == ["user_id,item_id,category_id,behaviour,ts"]


def test_bulk_bodies_hold_two_documents(spark):
    docs = spark.createDataFrame([(json.dumps({"data": f"r{i}"}),) for i in range(5)], "document string").coalesce(1)
    bodies = [r.body for r in bulk_bodies(docs, "sensor", "readingData", 2).collect()]
    assert len(bodies) == 3
    lines = bodies[0].strip().split("\n")
    assert json.loads(lines[0]) == {"index": {"_index": "sensor", "_type": "readingData"}}
    assert len(lines) == 4 and bodies[-1].count("\n") == 2


def test_csv_file_table_drops_malformed_records(spark):
    from ripplekit.sources.lines import register_csv_table
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up records: one good, one short, one long, one with a bad number.
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("7,42,3,pv,1714960000\n7,42,3,pv\n7,42,3,pv,1714960000,x\n7,4x,3,pv,1714960000\n")
    rows = [tuple(r) for r in register_csv_table(spark, folder, "behaviour_csv").collect()]
    assert rows == [(7, 42, 3, "pv", 1714960000)]
    assert spark.sql("SELECT count(*) FROM behaviour_csv").first()[0] == 1


def test_scale_settings_size_partitions_from_input():
    from ripplekit.session import scale_settings
    big = scale_settings(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 * 1024)
    small = scale_settings(1024, executor_cores=4, executors=10)
    assert small["spark.sql.shuffle.partitions"] == "80"
    assert small["spark.sql.adaptive.enabled"] == "true"
