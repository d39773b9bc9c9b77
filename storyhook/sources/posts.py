"""Raw posts, one JSON object per line.

The reader applies an explicit nested schema, so no schema inference pass is
needed and unknown keys cost nothing. A line that is not a JSON object stays
visible with ``is_valid = false`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyhook.functions.records import is_one_json_value
from storyhook.functions.times import parse_post_created_at, to_topic_time
from storyhook.sources.feeds import distinct_lines, numbered_lines

# The parts of a raw post the jobs read.
POST_SCHEMA = (
    "id bigint, created_at string, full_text string, "
    "user struct<id: bigint>, "
    "entities struct<urls: array<struct<expanded_url: string>>>"
)


def scan_posts(lines: DataFrame, with_user: bool = False, dedupe: bool = True, columns: tuple[str, ...] = ()) -> DataFrame:
    """Parsed posts, one row per distinct ``(file_name, line_no)``.

    Columns: file_name, line_no, is_valid, id, created_at, full_text,
    expanded_urls (null items kept, in order), and ``user_id`` when asked; or
    the first three and ``columns``.
    """
    valid, j = F.col("is_valid"), F.col("post")
    cols = [
        "file_name",
        "line_no",
        "is_valid",
        F.when(valid, j["id"]).alias("id"),
        F.when(valid, j["created_at"]).alias("created_at"),
        F.when(valid, j["full_text"]).alias("full_text"),
        F.when(valid, F.transform(j["entities"]["urls"], lambda u: u["expanded_url"])).alias("expanded_urls"),
    ]
    if with_user:
        cols.append(F.when(valid, j["user"]["id"]).alias("user_id"))
    # Parsed in a column of its own, so that each line is parsed once.
    parsed = lines.select(
        "file_name",
        "line_no",
        (F.json_object_keys("line").isNotNull() & is_one_json_value(F.col("line"))).alias("is_valid"),
        F.from_json("line", POST_SCHEMA).alias("post"),
    )
    out = parsed.select(*cols)
    return distinct_lines(out, ("is_valid", *columns) if columns else ()) if dedupe else out


def extract_posts(posts: DataFrame) -> DataFrame:
    """Reduce scanned posts to ``post_id, posted_at, urls, text``, as far as
    they were scanned; invalid lines are dropped, posts without links are
    kept."""
    parts = {
        "id": F.col("id").alias("post_id"),
        "created_at": parse_post_created_at("created_at").alias("posted_at"),
        "expanded_urls": F.col("expanded_urls").alias("urls"),
        "full_text": F.col("full_text").alias("text"),
        "user_id": F.col("user_id"),
    }
    return posts.where(F.col("is_valid")).select("file_name", "line_no", *(c for name, c in parts.items() if name in posts.columns))


def post_time_columns(posts: DataFrame) -> DataFrame:
    """``created_at`` with its parsed timestamp and its topic text form."""
    ts = parse_post_created_at("created_at")
    return posts.where(F.col("is_valid")).select(
        "file_name", "line_no", "created_at",
        ts.alias("posted_at"), to_topic_time(ts).alias("post_time"),
    )


def expand_urls(posts: DataFrame) -> DataFrame:
    """Every link of every valid post with its position, from 0."""
    return posts.where(F.col("is_valid")).select(
        "file_name", "line_no", F.posexplode("expanded_urls").alias("pos", "expanded_url")
    )



def read_post_files(spark, root: str, pattern: str = "*.jsonl"):
    """Raw post lines ``(file_name, line_no, line)`` from JSON-lines capture files
    under ``root`` (any Hadoop file system). The files are read as text so a
    broken line stays a row that :func:`scan_posts` marks invalid instead of
    failing the read."""
    return numbered_lines(spark, root, pattern)
