"""The tab-separated event and mention feeds.

Both feeds are headerless exports, one record per line, where quotes have no
special meaning and an empty field means a missing value. A line is
well-formed when it has exactly the expected number of fields and its first
field is an integer; anything else is set aside, so a bad line never stops a
job. The input is a DataFrame of raw lines ``(file_name, line_no, line)``,
where rows equal in ``(file_name, line_no)`` are copies of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storyhook.functions.text import null_if_empty, signed_int, signed_long
from storyhook.functions.times import batch_time_of, parse_compact_time
from storyhook.session import run_dir

# Field counts of well-formed lines.
EVENT_FIELDS = 61
MENTION_FIELDS = 16

EVENTS = "events"
MENTIONS = "mentions"
FILE_ENDINGS = {EVENTS: ".export.csv", MENTIONS: ".mentions.csv"}

EVENT_COLUMNS = [
    "file_name", "line_no", "batch_time", "event_id", "event_date", "actor1", "actor2",
    "n_mentions", "n_sources", "n_articles", "url",
]
MENTION_COLUMNS = [
    "file_name", "line_no", "event_id", "event_time", "mention_time", "event_ts",
    "mention_ts", "source_name", "mention_url",
]


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _field(fields: Column, i: int) -> Column:
    return null_if_empty(F.get(fields, i))


def line_check(lines: DataFrame, n_fields: int) -> DataFrame:
    """Add ``fields``, ``n_fields`` and ``reason`` (null for a well-formed
    line, ``field_count`` or ``event_id`` otherwise)."""
    fields = _fields(F.col("line"))
    return (
        lines.withColumn("fields", fields)
        .withColumn("n_fields", F.size("fields"))
        .withColumn(
            "reason",
            F.when(F.col("n_fields") != n_fields, F.lit("field_count"))
            .when(signed_long(F.get(F.col("fields"), 0)).isNull(), F.lit("event_id")),
        )
    )


def distinct_lines(df: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(file_name, line_no)``, with all columns or only those.

    Rows equal in ``(file_name, line_no)`` are copies of one line, so their
    parsed values are equal too and a plain ``distinct`` keeps exactly one row
    per line. Unlike keeping the first of several string columns, it runs as a
    hash aggregate (partial, map-side). Spark cannot leave out columns that it
    groups by: name those you need, or the shuffle carries all of them."""
    return (df.select("file_name", "line_no", *columns) if columns else df).distinct()


def scan_events(lines: DataFrame, n_fields: int = EVENT_FIELDS, columns: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """Typed events from raw event lines, one row per well-formed line.

    Columns: file_name, line_no, batch_time, event_id, event_date, actor1,
    actor2, n_mentions, n_sources, n_articles, url; or the first two and
    ``columns``. Without ``dedupe`` copies of a line stay.
    """
    checked = line_check(lines, n_fields).where(F.col("reason").isNull())
    f = F.col("fields")
    date_text = _field(f, 1)
    typed = checked.select(
        "file_name",
        "line_no",
        batch_time_of("file_name").alias("batch_time"),
        signed_long(F.get(f, 0)).alias("event_id"),
        F.when(date_text.rlike("^[0-9]{8}$"), F.try_to_date(date_text, "yyyyMMdd")).alias("event_date"),
        _field(f, 6).alias("actor1"),
        _field(f, 16).alias("actor2"),
        signed_int(_field(f, 31)).alias("n_mentions"),
        signed_int(_field(f, 32)).alias("n_sources"),
        signed_int(_field(f, 33)).alias("n_articles"),
        _field(f, 60).alias("url"),
    )
    return distinct_lines(typed, columns) if dedupe else typed


def scan_mentions(lines: DataFrame, n_fields: int = MENTION_FIELDS, columns: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """Typed mentions from raw mention lines, one row per well-formed line.

    Columns: file_name, line_no, event_id, event_time, mention_time (the raw
    14-digit texts), event_ts, mention_ts, source_name, mention_url; or the
    first two and ``columns``. Without ``dedupe`` copies of a line stay, which
    saves a shuffle where they do not change the result (minima, distinct
    values).
    """
    checked = line_check(lines, n_fields).where(F.col("reason").isNull())
    f = F.col("fields")
    typed = checked.select(
        "file_name",
        "line_no",
        signed_long(F.get(f, 0)).alias("event_id"),
        _field(f, 1).alias("event_time"),
        _field(f, 2).alias("mention_time"),
        parse_compact_time(_field(f, 1)).alias("event_ts"),
        parse_compact_time(_field(f, 2)).alias("mention_ts"),
        _field(f, 4).alias("source_name"),
        _field(f, 5).alias("mention_url"),
    )
    return distinct_lines(typed, columns) if dedupe else typed


def malformed_lines(lines: DataFrame, feed: str, n_fields: int) -> DataFrame:
    """Lines a scan sets aside: feed, file_name, line_no, n_fields, reason."""
    checked = line_check(lines, n_fields).where(F.col("reason").isNotNull())
    return distinct_lines(
        checked.select(
            F.lit(feed).alias("feed"), "file_name", "line_no",
            F.col("n_fields").cast("int").alias("n_fields"), "reason",
        )
    )


def select_period(lines: DataFrame, prefix: str, feed: str | None = None) -> DataFrame:
    """Lines of the batch files whose name starts with ``prefix``: 4 digits
    pick a year, 6 a month, 8 a day and 14 one 15-minute batch. With ``feed``
    the name must also end as that feed's files do. On Parquet both tests are
    pushed into the scan."""
    if not (prefix.isdigit() and len(prefix) in (4, 6, 8, 14)):
        raise ValueError(f"period prefix must be 4, 6, 8 or 14 digits, got {prefix!r}")
    return lines.where(F.col("file_name").startswith(prefix) & F.col("file_name").endswith(FILE_ENDINGS.get(feed, "")))


def read_feed_files(spark: SparkSession, root: str, feed: str, prefix: str = "") -> DataFrame:
    """Raw lines straight from exported files under ``root`` (any Hadoop file
    system, object stores included), selected by name prefix the way the
    exporter names them: ``<prefix>*.export.csv`` for events and
    ``<prefix>*.mentions.csv`` for mentions.

    Returns ``(file_name, line_no, line)``, the columns the scans take.
    """
    return numbered_lines(spark, root, f"{prefix}*{FILE_ENDINGS[feed]}")


def numbered_lines(spark: SparkSession, root: str, pattern: str, path: str | None = None) -> DataFrame:
    """Lines of the text files below ``root`` with their 1-based number:
    ``file_name, line_no, line``.

    A large file is read in blocks by several tasks, none of which knows how
    many lines come before its own. So the lines are first stored at ``path``
    with their block and their order in it. The lines of each block are then
    counted, and the counts of a file's earlier blocks give the number that a
    block starts with. No task ever holds or sorts a whole file.

    Files of one name in several folders are copies: each line is there once.
    """
    path = path or run_dir(spark, "raw-lines")
    spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True).text(root).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    ).write.parquet(path)
    lines = spark.read.schema("file string, file_name string, block long, place long, line string").parquet(path)
    # One row per block. A block is read by one task, so places follow each other.
    blocks = lines.groupBy("file", "file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("file", "file_name", "block", (before - F.col("first") + 1).alias("shift"), (before + F.col("n")).alias("last"))
    # The lines that a copy in an earlier folder has already.
    files = starts.groupBy("file_name", "file").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("file_name").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    had = files.select("file", F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("had"))
    starts = starts.join(had, "file").select("file", "block", "shift", "had")
    # One row per block goes to every task, so that the lines stay where they are.
    numbered = lines.join(F.broadcast(starts), ["file", "block"]).withColumn("line_no", F.col("place") + F.col("shift"))
    return numbered.where(F.col("line_no") > F.col("had")).select("file_name", F.col("line_no").cast("int").alias("line_no"), "line")
