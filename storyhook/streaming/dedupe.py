"""Dropping redelivered records within a time horizon.

A record is dropped when an earlier kept record had exactly the same value no
more than ``horizon_us`` before it; a copy arriving later than that is kept
again and starts a new horizon. Records are judged in order of ``(msg_ts,
partition, offset)``, whatever order they arrive in.

Each micro-batch appends its verdicts to a table. A late record can change what
was decided for later copies of its value: those are judged again and their
new verdicts appended, and the last verdict on a record counts. Nothing before
the batch's first record of a value can change, so only the hour before it and
what follows is read again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyhook.streaming.sinks import latest_by_key, read_batches, write_batch

# Runs in Python workers; shipped with the task (see sketches.py).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HORIZON_US = 3_600_000_000
RECORD = ["partition", "offset"]
VERDICT_SCHEMA = "digest string, ts_us long, partition int, offset long, kept boolean"

JUDGED_SCHEMA = "digest string, ts_us long, partition int, offset long, was_kept boolean, since_us long, kept boolean"


def judge(horizon_us: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The horizon rule over rows sorted by digest, time, partition and offset.
    Rows before ``since_us`` keep the verdict they have. Only the last kept
    copy is remembered, so a value may have any number of records."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        value, last = None, None
        for rows in batches:
            kept = []
            for digest, ts, since, was in zip(rows["digest"], rows["ts_us"], rows["since_us"], rows["was_kept"]):
                if digest != value:
                    value, last = digest, None
                keep = bool(was) if ts < since else last is None or ts - last > horizon_us
                if keep:
                    last = ts
                kept.append(keep)
            yield rows.assign(kept=kept)

    return run


def judge_batch(records: DataFrame, path: str, batch_id: int, horizon_us: int = HORIZON_US) -> None:
    """Judge the records of a micro-batch and store every verdict that is new
    or has changed."""
    new = records.select(
        F.sha2("value", 256).alias("digest"), F.unix_micros("msg_ts").alias("ts_us"), *RECORD,
    ).persist()
    rows = new.withColumn("was_kept", F.lit(None).cast("boolean"))
    since = new.groupBy("digest").agg(F.min("ts_us").alias("since_us"))
    if batch_id > 0:
        first = new.agg(F.min("ts_us")).first()[0] or 0
        before = read_batches(records.sparkSession, path, VERDICT_SCHEMA).where(
            (F.col("batch_id") < batch_id) & (F.col("ts_us") >= first - horizon_us)
        )
        touched = before.join(since, "digest").where(F.col("ts_us") >= F.col("since_us") - horizon_us)
        known = latest_by_key(touched.drop("since_us"), RECORD).withColumnRenamed("kept", "was_kept")
        rows = rows.unionByName(known)
    # A record delivered twice under its own offset is one record.
    rows = rows.groupBy("digest", "ts_us", *RECORD).agg(F.max("was_kept").alias("was_kept"))
    ordered = rows.join(since, "digest").repartition("digest").sortWithinPartitions("digest", "ts_us", *RECORD)
    judged = ordered.mapInPandas(judge(horizon_us), JUDGED_SCHEMA)
    write_batch(judged.where(~F.col("kept").eqNullSafe(F.col("was_kept"))).select(
        "digest", "ts_us", *RECORD, "kept"), path, batch_id)
    new.unpersist()


def kept_records(spark: SparkSession, path: str) -> DataFrame:
    """The records kept so far: ``partition, offset, msg_ts``."""
    last = latest_by_key(read_batches(spark, path, VERDICT_SCHEMA), RECORD)
    return last.where("kept").select(*RECORD, F.timestamp_micros("ts_us").alias("msg_ts"))
