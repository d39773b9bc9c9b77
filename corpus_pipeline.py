"""Turn the documents of a folder of tables into training text.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of
``docs``, with the same columns; the last one returns token ids. A stage works
on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyhook.llm import exact_dedup, parity_join, phrase_index, queries, sentence_pieces
from storyhook.llm.stored import stored
from storyhook.session import run_dir
from storyhook.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is not among the ``doc_id`` of ``ids``. These
    are stored first: the shuffles behind them can go, and Spark knows how few
    they are before it shuffles the texts."""
    out = stored(ids.select(F.col("doc_id").alias("_out")), run_dir(docs.sparkSession, "dropped-ids"))
    return docs.join(out, docs["doc_id"] == out["_out"], "left_anti")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    scored = queries.quality_scores(spark, docs, data_dir)
    return _without(docs, scored.where(F.col("score") < queries.MIN_QUALITY))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact_dedup.mark_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its
    five-word runs."""
    return _without(docs, parity_join.similar_groups(docs, words=5, percent=80).where("component_id != doc_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    found = queries.phrase_matches(spark, docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return queries.encoded(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, each stored before the next reads it."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
