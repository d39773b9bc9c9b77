"""Token totals by source, language and tokenizer that follow every change.

Each batch of changed documents is stored as signed rows: what a document
counted for so far is taken back, and its new count is added. Totals are plain
sums of these rows, so a change never recounts what stays as it is.

A batch counts once. Its rows become visible with a commit record written
last; repeating a committed batch does nothing, and rows of an attempt that
never reached its commit are not read.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
CHANGE_COLUMNS = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long, attempt string"
TOTAL_COLUMNS = "source string, lang string, tokenizer string, docs long, tokens long, attempt string"
COMMIT_COLUMNS = "batch string, attempt string"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-pair vocabulary: its version's name and its file of ranks,
    which the session's own process reads."""

    version: str
    rank_file: str
    pattern: str = SPLIT_PATTERN


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``tokens``, the token count of ``text``; null texts have none."""
    with open(tokenizer.rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary
    columns = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding("counted", pat_str=tokenizer.pattern, mergeable_ranks=merges, special_tokens={})
        for batch in batches:
            tokens = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in columns), pa.array(tokens, pa.int64())], [*(f.name for f in columns), "tokens"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
    return docs.select(*(f.name for f in columns), "text").mapInArrow(run, f"{schema}, tokens long")


def _committed(spark: SparkSession, store: str, table: str, columns: str) -> DataFrame:
    """Rows of committed attempts; of two commits of a batch one counts."""
    valid = _read(spark, f"{store}/commits", COMMIT_COLUMNS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return _read(spark, f"{store}/{table}", columns).join(valid.select("attempt"), "attempt", "left_semi")


def _read(spark: SparkSession, path: str, columns: str) -> DataFrame:
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def commit_batch(changes: DataFrame, store: str, batch: str, tokenizer: Tokenizer) -> bool:
    """Apply ``changes`` (``doc_id, text, source, lang, deleted``) to the
    totals under ``store``; false if ``batch`` was committed before.

    A known document is revised, an unknown one inserted and one marked
    ``deleted`` taken back, under this tokenizer version only. Rows that
    repeat an id within a batch all count until that id changes again. Batches
    are committed one after another.
    """
    spark = changes.sparkSession
    if not _read(spark, f"{store}/commits", COMMIT_COLUMNS).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    changed = changes.select(F.col("doc_id").cast("long"), "text", "source", "lang", F.coalesce("deleted", F.lit(False)).alias("deleted"))
    new = count_tokens(changed.where("not deleted").drop("deleted"), tokenizer).select(
        "doc_id", "source", "lang", F.lit(tokenizer.version).alias("tokenizer"), F.lit(1).cast("long").alias("docs"), "tokens"
    )
    old = (
        _committed(spark, store, "changes", CHANGE_COLUMNS)
        .where(F.col("tokenizer") == tokenizer.version)
        .join(changed.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id", *GROUP)
        .agg((-F.sum("docs")).alias("docs"), (-F.sum("tokens")).alias("tokens"))
        .where("docs != 0 or tokens != 0")
    )
    new.unionByName(old).withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(f"{store}/changes")
    # A folder of its own, so that the batch's sums don't read older changes.
    signed = spark.read.schema(CHANGE_COLUMNS).parquet(f"{store}/changes").where(F.col("attempt") == attempt)
    sums = signed.groupBy(*GROUP, "attempt").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    sums.write.mode("append").parquet(f"{store}/totals")
    spark.createDataFrame([(batch, attempt)], COMMIT_COLUMNS).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens`` over all committed
    batches; groups whose documents are all gone are left out."""
    return (
        _committed(spark, store, "totals", TOTAL_COLUMNS)
        .groupBy(*GROUP)
        .agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
        .where("n_docs != 0 or n_tokens != 0")
    )
