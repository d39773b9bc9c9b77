"""Similarity groups against a comparison of every two documents."""

from __future__ import annotations

import random
import re

import pytest

from storyhook.llm import parity_join
from storyhook.llm.parity_join import similar_groups


def _shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))}


def _brute(docs, size, percent):
    sets = {i: _shingles(t, size) for i, t in docs}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def _documents():
    """Made-up families of copies with ever more changed words, odd rows too."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(4000)]
    docs = ["", None, " \n\t", "one", "One", "one two", "a b c", "A  B\tc", "Ärger und é", "x" * 9000 + " y z", "same " * 500, "same " * 700]
    for length in (9, 12, 19, 20, 40, 150, 700, 3000):
        base = [rng.choice(vocabulary) for _ in range(length)]
        for changes in (0, 0, 1, 1, 2, 3, 4, 6, 9, 14, 20):
            copy = list(base)
            for _ in range(min(changes * max(1, length // 200), length)):
                copy[rng.randrange(length)] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
        docs.append(" ".join(base[:-1]))
        docs.append(" ".join(base + base[: max(1, length // 12)]))
    ids = list(range(len(docs)))
    rng.shuffle(ids)
    return list(zip(ids, docs))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 60), (1, 50)])
def test_groups_equal_brute_force(spark, size, percent):
    docs = _documents()
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' node", "1 leader")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(df, size, percent).collect()}
    assert got == _brute(docs, size, percent)


def test_many_documents_of_one_leader(spark, monkeypatch):
    """Chains of made-up copies, each a little further from the first, dealt
    into blocks much smaller than a chain."""
    monkeypatch.setattr(parity_join, "BLOCK", 8)
    docs = [(100 * chain + i, " ".join(f"w{n}" for n in range(i + 1000 * chain, i + 60 + 1000 * chain))) for chain in range(2) for i in range(0, 90, 1)]
    docs += [(1000 + i, " ".join(f"w{n}" for n in range(i, i + 60)) + f" end{i}") for i in range(0, 60, 7)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90).collect()}
    assert got == _brute(docs, 3, 90)


def test_sets_of_half_the_size(spark):
    """Similar sets whose sizes lie far apart."""
    words = [f"w{i}" for i in range(12)]
    df = spark.createDataFrame([(1, " ".join(words[:6])), (2, " ".join(words))], "doc_id long, text string")
    assert {r["component_id"] for r in similar_groups(df, 1, 50).collect()} == {1}


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
