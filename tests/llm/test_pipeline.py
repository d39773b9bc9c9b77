"""The stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def tables(spark, tmp_path):
    """Good and poor texts with exact copies, near copies, a benchmark passage
    and rows without text."""
    rng = random.Random(9)
    words = [a + b for a in ("st", "r", "l", "m", "th", "gr") for b in ("one", "iver", "and", "ill", "ere", "een", "ow")]
    text = lambda n, mark="": " ".join(rng.choice(words) + mark for _ in range(n))
    docs = [(i, text(60)) for i in range(200)] + [(i, text(60, "$$$")) for i in range(200, 320)]
    docs += [(400, docs[0][1]), (401, docs[0][1]), (402, docs[1][1] + " river")]
    item = text(14)
    docs += [(404, text(30) + " " + item + " " + text(30)), (405, None), (406, ""), (407, text(30_000))]
    write = lambda name, rows, columns: spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    write("documents", [(i, t, "en", "s", len(t or "")) for i, t in docs], COLUMNS)
    write("labels", [(i, int(i < 200)) for i in range(320) if i % 2], "doc_id long, quality int")
    write("benchmark", [("a", item), ("b", None)], "item_id string, text string")
    return str(tmp_path)


def test_each_stage_drops_what_it_is_for(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {r["doc_id"] for r in docs.collect()}
    dropped = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/out-{number}")
        docs = spark.read.parquet(f"{tmp_path}/out-{number}")
        now = {r["doc_id"] for r in docs.select("doc_id").collect()}
        dropped.append(left - now)
        left = now
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    poor, exact, near, benchmark, encoded = dropped
    assert set(range(200, 320)) <= poor and not poor & set(range(200))
    assert exact - {405, 406} == {0, 400} and near == {402} and benchmark == {404} and not encoded
    assert docs.where("not restored").count() == 0


def test_no_documents(spark, tables, tmp_path):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0
