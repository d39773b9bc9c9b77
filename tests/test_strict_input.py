"""Broken JSON, clean feeds and raw files. All lines are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from storyhook.functions.records import decoded_record_columns
from storyhook.plans import catalog_jobs
from storyhook.sources import feeds, posts


def test_only_whole_json_objects_are_posts(spark):
    lines = ['{"id":1}', ' {"id":1} ', '{"id":1} junk', '{"id":1}}', '{"id":1},{"id":2}', '{"id":1}] x', '[1]', '{"id":', "", '{"a":1,"a":2}']
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    valid = {r["line_no"] for r in posts.scan_posts(df).where("is_valid").collect()}
    assert valid == {0, 1, 9}


def test_wrongly_typed_elements_are_null(spark):
    record = ["20150801 00:00:00", [], "t", 7, 1, "k", 2, 3, "u", 4, 5, "s", "m"]
    values = [json.dumps(record[:3] + [e] + record[4:]) for e in (7, "7", 4.7, True, None)] + [json.dumps(record) + " trailing"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = df.withColumns(decoded_record_columns()).orderBy("i").collect()
    assert [r["event_id"] for r in rows] == [7, None, None, None, None, None]
    assert [r["n_elements"] for r in rows] == [13] * 5 + [None]


def test_clean_feeds_leave_an_empty_quarantine(spark, tmp_path):
    columns = "file_name string, line_no int, line string"
    for table, fields in (("event_lines", feeds.EVENT_FIELDS), ("mention_lines", feeds.MENTION_FIELDS)):
        spark.createDataFrame([("20150801000000-00.x", 1, "\t".join(["1"] * fields))], columns).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert catalog_jobs.drop_malformed(spark, str(tmp_path)).count() == 0


def test_lines_of_raw_files_are_numbered(spark, tmp_path):
    texts = {f"2015080100{i}000-00.export.csv": [f"{i}-{k}" for k in range(500)] for i in range(3)}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "20150801000000-00.mentions.csv").write_text("other\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # several tasks a file
    try:
        rows = feeds.read_feed_files(spark, str(tmp_path), feeds.EVENTS, "201508").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 1500
    assert {(r["file_name"], r["line_no"], r["line"]) for r in rows} == {(n, i + 1, t) for n, lines in texts.items() for i, t in enumerate(lines)}


def test_several_tasks_number_one_file(spark, tmp_path):
    (tmp_path / "one.jsonl").write_text("".join(f"{'x' * (i % 50)} {i}\n" for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    try:
        rows = feeds.numbered_lines(spark, str(tmp_path), "*.jsonl", str(tmp_path / "stored"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows.where("line_no != int(substring_index(line, ' ', -1)) + 1").count() == 0
    assert rows.select("line_no").distinct().count() == 20_000
    stored = spark.read.parquet(str(tmp_path / "stored"))
    tasks = stored.groupBy(F.spark_partition_id(), F.input_file_name()).count()
    assert tasks.count() > 10 and tasks.agg(F.max("count")).first()[0] < 4000
