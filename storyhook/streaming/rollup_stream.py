"""Keeping the per-event mention rollup current as mention files land.

Each micro-batch rolls its new lines up per event and stores that partial
rollup under its batch id. Every ``MERGE_EVERY`` batches the partials are merged
with the last merged table into a new one, so a read combines one table and a
few partials however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyhook.operators.rollup import ROLLUP_COLUMNS, merge_rollups, mention_rollup
from storyhook.sources import snapshots
from storyhook.sources.feeds import scan_mentions
from storyhook.streaming.deliveries import new_lines
from storyhook.streaming.sinks import read_batches, start, write_batch

MERGE_EVERY = 32
ROLLUP_SCHEMA = (
    "event_id bigint, n_reports bigint, coverage_minutes bigint, coverage_legacy int, source_names array<string>, "
    "mention_urls array<string>, first_mention_ts timestamp, last_mention_ts timestamp"
)


def start_rollup(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True, merge_every: int = MERGE_EVERY):
    def batch(df: DataFrame, batch_id: int) -> None:
        new = new_lines(df, f"{path}/ledger", batch_id)
        write_batch(mention_rollup(scan_mentions(new)), f"{path}/parts", batch_id)
        new.unpersist()
        if (batch_id + 1) % merge_every == 0:
            merged = current_rollup(df.sparkSession, path, before=batch_id)
            merged.write.mode("overwrite").parquet(f"{snapshots.version_path(f'{path}/merged', batch_id)}/rollup")

    return start(lines.writeStream.foreachBatch(batch), checkpoint, available_now)


def current_rollup(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The rollup of all lines so far. With ``before``, merged tables of that
    batch or later ones are left aside."""
    done = [v for v in snapshots.finished_versions(spark, f"{path}/merged", "rollup") if before is None or v < before]
    parts = read_batches(spark, f"{path}/parts", ROLLUP_SCHEMA)
    if before is not None:
        parts = parts.where(F.col("batch_id") <= before)
    if done:
        merged = spark.read.schema(ROLLUP_SCHEMA).parquet(f"{snapshots.version_path(f'{path}/merged', done[-1])}/rollup")
        parts = parts.where(F.col("batch_id") > done[-1]).drop("batch_id").unionByName(merged)
    return merge_rollups(parts).select(*ROLLUP_COLUMNS)
