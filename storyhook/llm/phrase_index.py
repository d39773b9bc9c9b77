"""Exact and proximity search for test phrases in a training corpus.

A positional inverted index lists, for each term a test set can ask for,
where it stands in which document. A phrase is looked up from its rarest
terms: their posting lists, shifted by the term's offset in the phrase, are
intersected, and the few places left are compared with the text in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyhook.llm.columns import words
from storyhook.llm.stored import stored
from storyhook.session import run_dir

# Words of a phrase cut from a test item.
WINDOW_WORDS = 10
# Words to each side of a phrase's rarest term among which the others count as
# near: room for any order and a few words in between.
NEAR_WORDS = 12
# Tasks that share the phrases of one term: common words stand in very many.
TERM_SALTS = 32


def test_phrases(items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``size`` words of every item; an item with fewer words is
    one phrase, an item without words none. Equal phrases are one row:
    ``phrase`` (words joined by blanks), ``terms``, ``items`` (ids as text)."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (size - 1)))
    return (
        items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), words(F.col(text_col)).alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("terms"))
        .groupBy(F.array_join("terms", " ").alias("phrase"), "terms")
        .agg(F.collect_set("item").alias("items"))
    )


def build_index(docs: DataFrame, phrases: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings ``term, doc, pos`` (0-based) of all terms that occur
    in ``phrases``, in document order, and return the stored table.

    The vocabulary is joined without a hint: Spark broadcasts it while it is
    small and shuffles both sides when it is not.
    """
    spark = docs.sparkSession
    phrases.select(F.explode("terms").alias("term")).distinct().write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    docs.select(F.col(id_col).alias("doc"), F.posexplode(words(F.col(text_col))).alias("pos", "term")).join(vocabulary, "term").select(
        "term", "doc", "pos"
    ).write.parquet(f"{path}/postings")
    return spark.read.parquet(f"{path}/postings")


def _rarest_terms(index: DataFrame, phrases: DataFrame, terms: int) -> DataFrame:
    """The ``terms`` rarest places of each phrase: ``phrase, term, offset,
    needed``. Phrases with a term the corpus lacks are left out."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(TERM_SALTS - 1)))
    frequency = index.groupBy("term").agg(F.count("*").alias("n")).withColumn("salt", salts)
    ranked = F.sort_array(F.collect_list(F.struct("n", "offset", "term")))
    return (
        phrases.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
        .withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(TERM_SALTS)).cast("int"))
        .join(frequency, ["term", "salt"])
        .groupBy("phrase", "size")
        .agg(ranked.alias("ranked"))
        .where(F.size("ranked") == F.col("size"))
        .select("phrase", F.least("size", F.lit(terms)).alias("needed"), F.inline(F.slice("ranked", 1, terms)))
        .select("phrase", "term", "offset", "needed")
    )


def phrase_candidates(index: DataFrame, phrases: DataFrame, terms: int = 2) -> DataFrame:
    """Places ``doc, start, phrase`` where the ``terms`` rarest terms of a
    phrase all stand at their offsets. No occurrence is missed."""
    # Stored, so that Spark knows its size when it plans the join and need not
    # shuffle the index for a small set of phrases.
    path = run_dir(index.sparkSession, "rarest-terms")
    _rarest_terms(index, phrases, terms).withColumn("key", F.xxhash64("phrase")).drop("phrase").write.parquet(path)
    return (
        index.join(index.sparkSession.read.parquet(path), "term")
        .select("doc", "key", (F.col("pos") - F.col("offset")).alias("start"), "needed")
        .where(F.col("start") >= 0)
        .groupBy("doc", "key", "start", "needed")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") >= F.col("needed"))
        .join(phrases.select(F.xxhash64("phrase").alias("key"), "phrase", "terms", "items"), "key")
        .select("doc", "start", "phrase", F.size("terms").alias("size"), "items")
    )


def _near_candidates(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """All places ``doc, pos`` of each phrase's rarest term, with the ``terms``
    and ``items`` of the phrase."""
    path = run_dir(index.sparkSession, "anchors")
    _rarest_terms(index, phrases, 1).select("term", F.xxhash64("phrase").alias("key")).write.parquet(path)
    return (
        index.join(index.sparkSession.read.parquet(path), "term")
        .select("doc", "pos", "key")
        .join(phrases.select(F.xxhash64("phrase").alias("key"), F.array_distinct("terms").alias("terms"), "phrase", "items"), "key")
        .select("doc", "pos", "terms", "phrase", "items")
    )


def find_phrases(
    docs: DataFrame, index: DataFrame, phrases: DataFrame, id_col: str = "doc_id", text_col: str = "text", within: int | None = None
) -> DataFrame:
    """Every document with the test phrases it holds.

    Returns ``<id_col>, n_words, matches``: an array of ``start, size,
    phrase, items`` that were compared word by word with the document's text.
    A null text has no words, documents that repeat an id are searched each,
    and extra columns are ignored.

    With ``within``, ``near`` lists the matches of :func:`near_matches` as
    ``pos, terms, phrase, items``. They are looked up in the text, which is at
    hand here, instead of in the postings of every term.
    """
    exact = F.struct("start", "size", "phrase", "items")
    places = phrase_candidates(index, phrases).select("doc", exact.alias("place"))
    lists = {"places": "place"}
    if within is not None:
        near = _near_candidates(index, phrases).select("doc", F.struct("pos", "terms", "phrase", "items").alias("anchor"))
        places = places.unionByName(near, allowMissingColumns=True)
        lists["anchors"] = "anchor"
    # Stored, so that Spark knows how few they are before it shuffles the texts.
    by_doc = stored(places.groupBy("doc").agg(*(F.collect_list(c).alias(name) for name, c in lists.items())), run_dir(docs.sparkSession, "phrase-places"))
    listed = [F.coalesce(name, F.expr("array()").cast(by_doc.schema[name].dataType)).alias(name) for name in lists]
    same = lambda m: F.array_join(F.slice("words", m["start"] + 1, m["size"]), " ") == m["phrase"]

    def close(a: Column) -> Column:
        first = F.greatest(a["pos"] - within, F.lit(0))
        return F.size(F.array_except(a["terms"], F.slice("words", first + 1, a["pos"] + within + 1 - first))) == 0

    found = [F.filter("places", same).alias("matches")] + ([F.filter("anchors", close).alias("near")] if within is not None else [])
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return (
        texts.join(by_doc, F.col("_id").eqNullSafe(F.col("doc")), "left")
        .select("_id", words(F.col("_text")).alias("words"), *listed)
        .select(F.col("_id").alias(id_col), F.size("words").alias("n_words"), *found)
    )


def contamination(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Sum the matches of :func:`find_phrases` up: ``n_hit`` words inside a
    match, ``items`` matched (sorted as text) and ``contaminated``. Where
    proximity was searched, ``near_items`` are the items matched by it, which
    include those of exact matches if ``within`` spans a phrase."""
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["size"] - 1)))
    items = lambda matches: F.array_sort(F.array_distinct(F.flatten(F.transform(matches, lambda m: m["items"]))))
    near = [items("near").alias("near_items")] if "near" in found.columns else []
    return found.select(
        id_col, F.col("n_words").cast("long"), F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), items("matches").alias("items"), *near
    ).withColumn("contaminated", F.col("n_hit") > 0)


def near_matches(index: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """Documents where all terms of a phrase stand, in any order, at most
    ``within`` words from one occurrence of its rarest term: ``doc, phrase,
    pos`` of that occurrence."""
    anchors = _rarest_terms(index, phrases, 1).select("phrase", "term")
    at = index.join(anchors, "term").select("phrase", "doc", F.col("pos").alias("anchor"))
    wanted = phrases.select("phrase", F.explode(F.array_distinct("terms")).alias("term"), F.size(F.array_distinct("terms")).alias("needed"))
    near = F.abs(F.col("pos") - F.col("anchor")) <= within
    return (
        at.join(wanted, "phrase")
        .join(index, ["doc", "term"])
        .where(near)
        .groupBy("phrase", "doc", "anchor", "needed")
        .agg(F.count_distinct("term").alias("found"))
        .where(F.col("found") == F.col("needed"))
        .select("doc", "phrase", F.col("anchor").alias("pos"))
    )
