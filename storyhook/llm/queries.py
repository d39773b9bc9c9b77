"""The operators applied to a folder of tables.

Each function takes a session and the folder with ``documents``, ``labels``,
``pages`` and ``benchmark`` tables and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyhook.llm import (
    centroid_clusters, exact_dedup, host_reputation, language_id, merkle_manifest, parity_join, phrase_index,
    quality_model, repeated_passages, secret_ledger, sentence_pieces, token_rollups, warc,
)
from storyhook.llm.columns import ascii_lower
from storyhook.llm.host_reputation import ALLOW, BLOCK, UrlRule
from storyhook.session import run_dir
from storyhook.sources.tables import read_table

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
ARCHIVED_AT = "2025-01-01T00:00:00Z"
# Documents that score lower are of poor quality.
MIN_QUALITY = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_hash(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary"))


def is_held_out(doc_id: Column) -> Column:
    """Documents whose label no model learns from, about a fifth."""
    return _id_hash(doc_id) % 5 == 0


def quality_scores(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Scores of ``docs`` by a model fitted on the labelled documents."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("good"))
    return quality_model.score(docs, quality_model.train(read_table(spark, data_dir, "documents"), labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score between 0 and 1 for every document."""
    scored = quality_scores(spark, read_table(spark, data_dir, "documents"), data_dir)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, *batches: DataFrame) -> DataFrame:
    """Documents and tokens by source and language, from a new store after the
    ``batches`` of changed documents were committed in turn."""
    store = run_dir(spark, "token-totals")
    tokenizer = token_rollups.Tokenizer("byte_bpe_50k", tokenizer_file("byte_bpe_50k.tiktoken"))
    for number, changes in enumerate(batches):
        token_rollups.commit_batch(changes, store, f"batch-{number}", tokenizer)
    return token_rollups.totals(spark, store)


def encoded(docs: DataFrame) -> DataFrame:
    """``docs`` as piece ids, and whether these decode to the text."""
    vocabulary = sentence_pieces.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, vocabulary), vocabulary)
    restored = F.coalesce("text", F.lit("")) == F.col("decoded")
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), restored.alias("restored"), "token_ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, and whether they decode to its text."""
    return encoded(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document's text."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by its host's
    reputation. A page's outcome is the quality label stored under its id."""
    outcomes = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return host_reputation.judge_urls(read_table(spark, data_dir, "pages"), outcomes, URL_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to deduplicated web archives and read back."""
    path = run_dir(spark, "archives")
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    warc.write_archives(pages, path, ARCHIVED_AT)
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, found through a new content ledger."""
    base = (secret_ledger.ASSIGN.name, secret_ledger.ACCESS.name, secret_ledger.HEX.name)
    versions = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    ledger = run_dir(spark, "secret-ledger")
    secret_ledger.scan_versions(versions, ledger)
    found = secret_ledger.report(versions, ledger)
    of_base = F.filter("spans", lambda s: s["rule"].isin(*base))
    return found.select(
        F.col("path").alias("doc_id"),
        *(f"n_{name}" for name in base),
        F.sha2(secret_ledger.spans_text(of_base), 256).alias("base_sha256"),
        secret_ledger.spans_text(F.col("spans")).alias("spans"),
    )


def phrase_matches(spark: SparkSession, docs: DataFrame, items: DataFrame, within: int | None = None) -> DataFrame:
    """Matches of the test ``items`` in ``docs``, summed up per document; with
    ``within`` also those by proximity."""
    path = run_dir(spark, "phrase-index")
    phrase_index.test_phrases(items).write.parquet(f"{path}/phrases")
    phrases = spark.read.parquet(f"{path}/phrases")
    index = phrase_index.build_index(docs, phrases, path)
    return phrase_index.contamination(phrase_index.find_phrases(docs, index, phrases, within=within))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and how
    many items it holds with their words in another order or spread out."""
    found = phrase_matches(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), phrase_index.NEAR_WORDS)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return parity_join.similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more
    that an earlier document has."""
    left = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _id_hash(F.col("doc_id")) % 4 == 2
    model = language_id.train(docs.where(F.coalesce(~held_out, F.lit(True))))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents, and whether each one's proof still leads
    to its root. One document in five is checked with its text lower-cased, a
    change that the proof must notice."""
    docs = read_table(spark, data_dir, "documents")
    record = lambda text: merkle_manifest.record_digest("doc_id", "source", "lang", "n_chars", text)
    changed = F.when(_id_hash(F.col("doc_id")) % 5 == 0, record(ascii_lower(F.col("text"))))
    leaves = docs.select("doc_id", "source", record(F.col("text")).alias("digest"), changed.alias("changed"))
    proved = merkle_manifest.build_manifest(leaves, "source", ["doc_id"])
    return proved.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        merkle_manifest.proof_digest(F.col("steps")).alias("proof_sha256"),
        merkle_manifest.fold(F.coalesce("changed", "digest"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 40 clusters, with how tight each cluster is."""
    found, centroids = centroid_clusters.cluster(read_table(spark, data_dir, "embeddings"), size=64, k=40, rounds=5, seed="2:")
    return centroid_clusters.with_inertia(found, centroids).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )
