"""Input tables, one Parquet dataset per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feed lines as captured: (file_name, line_no, line).
EVENT_LINES = "event_lines"
MENTION_LINES = "mention_lines"
POST_LINES = "post_lines"
STORY_POST_LINES = "story_post_lines"
# Topic records: (topic, partition, offset, msg_key, msg_ts, value).
POST_MESSAGES = "post_messages"
MATCH_MESSAGES = "match_messages"
# Hosts accepted by the domain filter: (host, added_on, note).
HOST_ALLOWLIST = "host_allowlist"

LINE_SCHEMA = "file_name string, line_no int, line string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections applied
    later are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_files(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``path`` as a stream, from the earliest file on.
    Without ``files_per_batch`` a batch takes all files that are there."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_files(data_dir: str, name: str) -> str:
    """The table ``name`` as a path that a stream can read. The braces make it a
    pattern, which may also stand for a single file."""
    return f"{data_dir.rstrip('/')}/{name}.{{parquet}}"
