"""Quality scores, token totals and sub-word ids on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from storyhook.llm import quality_model, sentence_pieces, token_rollups

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def test_linear_time_score_equals_all_pairs():
    rng = np.random.default_rng(2)
    model = quality_model.QualityModel(0.1, rng.normal(0, 1, 50), rng.normal(0, 0.3, (50, 4)))
    index, value = rng.permutation(50)[:9], rng.random(9)
    raw = 0.1 + model.linear[index] @ value
    raw += sum(model.vectors[index[a]] @ model.vectors[index[b]] * value[a] * value[b] for a in range(9) for b in range(a))
    assert np.isclose(model.score(index, value, np.array([9]))[0], 1 / (1 + np.exp(-raw)))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("ab cd ef the of in and with land stone river".split()) + rng.choice(["", "s", "er"])
    texts = [(" ".join(word() + ("" if good else "$$$") for _ in range(rng.randrange(5, 90))), good) for good in (1, 0) * 150]
    docs = spark.createDataFrame([(i, t, 0) for i, (t, _) in enumerate(texts)] + [(900, None, 0), (901, "", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, g) for i, (_, g) in enumerate(texts) if i < 200] + [(950, None)], "doc_id long, good int")
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(docs, quality_model.train(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == bool(texts[i][1]) for i in range(200, 300)]
    assert np.mean(right) > 0.97 and scores[900] == scores[901]
    assert quality_model.score(docs.limit(0), quality_model.train(docs, labels.limit(0))).count() == 0


def test_quality_told_by_metadata(spark):
    """Equal texts, made up, whose quality only their site and kind together tell."""
    rows = [(i, "the same text", ("a", "b", None)[i % 3], i // 3 % 2, int((i % 3 == 0) == (i // 3 % 2 == 0))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, metadata int, good int")
    model = quality_model.train(docs, docs.where("doc_id < 450").select("doc_id", "good"), metadata=("site", "metadata"))
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(docs, model).collect()}
    assert all((scores[r[0]] >= 0.5) == bool(r[4]) for r in rows[450:])
    plain = quality_model.score(docs, quality_model.train(docs, docs.select("doc_id", "good")))
    assert plain.select("score").distinct().count() == 1


@needs_tokenizers
def test_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    tokenizer = token_rollups.Tokenizer("v1", os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    columns = "doc_id long, text string, source string, lang string, deleted boolean"
    commit = lambda name, rows: token_rollups.commit_batch(spark.createDataFrame(rows, columns), str(tmp_path), name, tokenizer)
    sums = lambda: {(r["source"], r["lang"]): (r["n_docs"], r["n_tokens"]) for r in token_rollups.totals(spark, str(tmp_path)).collect()}
    first = [(1, "a b c", "s", "en", None), (2, "a b", "s", "en", False), (3, None, None, "de", False)]
    assert commit("one", first) and not commit("one", first)
    assert sums() == {("s", "en"): (2, 5), (None, "de"): (1, 0)}
    assert commit("two", [(1, "a", "t", "en", False), (2, None, None, None, True), (3, "a", None, "de", False)])
    assert sums() == {("t", "en"): (1, 1), (None, "de"): (1, 1)}


ODD_TEXTS = ["", " ", "  two  blanks  ", "a\n\nb\tc", "▁mark ▁", "émigré 漢字 😀", "x" * 5000, "0123 4567", "<s> </s> <0x41>", "word " * 300]


@needs_tokenizers
def test_pieces_restore_every_text(spark):
    vocabulary = sentence_pieces.load_vocabulary(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, None])], "doc_id long, text string")
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, vocabulary), vocabulary).collect()
    assert [r["decoded"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [*ODD_TEXTS, ""]


@needs_tokenizers
def test_unigram_ids_equal_the_library(tmp_path):
    """The vocabulary with scores of its own instead of merge ranks."""
    pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    from sentencepiece import SentencePieceProcessor

    model = pb2.ModelProto()
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    rng = random.Random(6)
    for p in model.pieces:
        p.score = 0.0 if p.type != p.NORMAL else -rng.uniform(4, 14)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    vocabulary, library = sentence_pieces.load_vocabulary(str(path)), SentencePieceProcessor(model_file=str(path))
    for text in ["The quick brown fox", "émigré déjà 漢字 😀 ok", "a  b   c", "tion thing 1234", "unbelievable\nwords"]:
        data = np.frombuffer(text.encode(), np.uint8)
        assert sentence_pieces.encode_batch(data, np.array([0, len(data)]), vocabulary)[0].tolist() == library.encode(text), text
