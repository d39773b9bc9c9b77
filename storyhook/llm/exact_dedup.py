"""Exact duplicate removal that one huge group of copies cannot slow down.

Copies meet in three steps, each comparing the full text and not only its
digest: within a task (map-side aggregation), within a salted digest group,
and between the winners of the salts. A group holding a third of all rows
therefore reaches the last step as at most one row per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups a digest is spread over before its salt winners are combined.
SALTS = 32


def _fingerprint(text):
    """Columns that tell two texts apart once their copies are merged."""
    return [F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("_check"), F.octet_length(text).alias("_bytes")]


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per distinct text: its fingerprint, ``keep_id`` (the largest id
    of its rows) and ``group_size``. Null texts count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # All rows of a task share a salt, so the task's own copies merge before
    # anything is shuffled.
    rows = docs.select(
        F.col(id_col).alias("_id"),
        text.alias("_text"),
        F.sha2(text, 256).alias("_digest"),
        (F.spark_partition_id() % salts).alias("_salt"),
    )
    winners = rows.groupBy("_digest", "_salt", "_text").agg(F.max("_id").alias("_id"), F.count("*").alias("_n"))
    merged = winners.groupBy("_digest", "_text").agg(F.max("_id").alias("keep_id"), F.sum("_n").alias("group_size"))
    return merged.select(*_fingerprint(F.col("_text")), "keep_id", "group_size")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Every row's id with the id that stays for its text.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256``. Texts are
    equal when identical; null counts as empty; of equal texts the largest id
    stays. Rows that repeat an id and text share one verdict, other columns
    are ignored, and an empty input gives no rows.
    """
    groups = duplicate_groups(docs, id_col, text_col, salts)
    members = docs.select(F.col(id_col), *_fingerprint(F.coalesce(F.col(text_col), F.lit(""))))
    return members.join(groups, ["text_sha256", "_check", "_bytes"]).select(
        id_col,
        "keep_id",
        "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
