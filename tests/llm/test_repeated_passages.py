"""Removed passages against a search for every string."""

from __future__ import annotations

import random

import pytest

from storyhook.llm.repeated_passages import remove_repeats


def _brute(docs, length):
    first = {}
    for i, text in docs:
        b = (text or "").encode()
        for k in range(len(b) - length + 1):
            first[b[k : k + length]] = min(i, first.get(b[k : k + length], i))
    out = {}
    for i, text in docs:
        b = (text or "").encode()
        gone = [False] * len(b)
        for k in range(len(b) - length + 1):
            if first[b[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        out[i] = (len(b), bytes(c for c, g in zip(b, gone) if not g), sum(g and not p for g, p in zip(gone, [False, *gone])))
    return out


def _documents():
    """Made-up texts with shared passages, edited copies and periodic runs."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcd eé\n") for _ in range(n))
    shared = [text(n) for n in (30, 49, 50, 51, 75, 120, 400)]
    docs = ["", None, "a", "é" * 60, "é" * 90, "ab" * 200, "ab" * 26, "x" * 49, "x" * 50, "x" * 51, text(49)]
    for _ in range(60):
        docs.append("".join(rng.choice([text(rng.randrange(40)), rng.choice(shared)]) for _ in range(rng.randrange(1, 6))))
    base = text(900)
    for _ in range(25):
        at = rng.randrange(900)
        docs.append(base[:at] + text(rng.randrange(4)) + base[at + rng.randrange(3) :])
    docs += [base, base, shared[2]]
    ids = list(range(len(docs)))
    rng.shuffle(ids)
    return list(zip(ids, docs))


@pytest.mark.parametrize("length", [8, 21, 50])
def test_removed_bytes_equal_brute_force(spark, length):
    docs = _documents()
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' core", "2 doc").repartition(7)
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["removed"])) for r in remove_repeats(df, length).collect()}
    assert got == _brute(docs, length)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_that_share_an_id(spark):
    """Two texts of one document, a copied row, and a later document."""
    passage = "a passage that stands in several of these documents, word by word"
    docs = [(1, "x" + passage), (1, passage + "yy"), (1, passage + "yy"), (None, passage), (2, "start " + passage + " end")]
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    left = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in rows)
    assert left == [(0, passage), (1, passage + "yy"), (1, passage + "yy"), (1, "x" + passage), (2, "start  end")]


def test_text_longer_than_a_chunk(spark):
    rng = random.Random(8)
    long = "".join(rng.choice("abcdefgh ") for _ in range(700_000))
    docs = [(1, long), (2, long[600_000:]), (3, "own " + long[300_000:300_500]), (4, "ab" * 300_000)]
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: len(r["kept"]) for r in rows} == {1: 700_000, 2: 0, 3: 4, 4: 600_000}
