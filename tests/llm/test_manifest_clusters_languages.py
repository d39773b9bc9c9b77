"""The dataset manifest, centroid clusters and language identification against
plain versions of their rules, on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa

from storyhook.llm import centroid_clusters, language_id, merkle_manifest, queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, digest string, size int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests: list[str], arity: int) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + arity])) for i in range(0, len(levels[-1]), arity)])
    return levels


def siblings(levels: list[list[str]], at: int, arity: int) -> list[tuple[str, str]]:
    steps = []
    for level in levels[:-1]:
        run = level[at // arity * arity : at // arity * arity + arity]
        steps.append(("".join(run[: at % arity]), "".join(run[at % arity + 1 :])))
        at //= arity
    return steps


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    """What ``document_proofs`` returns, worked out row by row."""
    entry = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha("".join(map(entry, (r[0], r[3], r[2], r[4], text))))
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[3], []).append((r[0] is not None, r[0] or 0, leaf(r, r[1]), r))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[2] for x in sorted(groups[s], key=lambda x: x[:3])], 16) for s in names}
    top = plain_tree([trees[s][-1][0] for s in names], 16)
    out = []
    for k, s in enumerate(names):
        for i, (_, _, digest, r) in enumerate(sorted(groups[s], key=lambda x: x[:3])):
            steps = siblings(trees[s], i, 16) + siblings(top, k, 16)
            folded = digest
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[1] is not None:
                folded = leaf(r, "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1]))
            for left, right in steps:
                folded = sha(left + folded + right)
            out.append((r[0], digest, trees[s][-1][0], top[-1][0], sha("".join(a + b for a, b in steps)), folded, folded == top[-1][0]))
    return out


def test_proofs_of_documents(spark, tmp_path):
    rng = random.Random(1)
    source = lambda i: "hot" if i < 300 else rng.choice(["é", "Z", "a", "", None, *(f"s{k}" for k in range(30))])
    rows = [(i, rng.choice(["Some Text", "ÀB", "low", "", None, "x" * 40_000]), rng.choice(["en", None]), source(i), i % 7, "clash", 1) for i in range(420)]
    rows += [rows[3], rows[3], (None, "No Id", None, "hot", None, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in queries.document_proofs(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(plain_proofs(rows), key=repr)
    assert {r[6] for r in got} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    rows = spark.createDataFrame([(1, "g", sha("one"))], "id long, g string, digest string")
    only = merkle_manifest.build_manifest(rows, "g", ["id"]).first()
    assert only["root"] == only["subroot"] == sha("one") and only["steps"] == []
    assert merkle_manifest.build_manifest(rows.limit(0), "g", ["id"]).count() == 0


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    good = [(i, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    x = np.array([v for _, v in good])
    centroids = x[sorted(range(len(good)), key=lambda j: sha(f"2:{good[j][0]}"))[:k]].copy()
    for moving in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(2)
        near = distance.argmin(1)
        if moving < rounds:
            for c in set(near.tolist()):
                centroids[c] = x[near == c].sum(0) // (near == c).sum()
    least = distance.min(1)
    name = lambda c: sha(",".join(map(str, centroids[c])))
    return [(good[j][0], int(c), int(least[j]), int(least[near == c].sum()), int(least.sum()), name(c)) for j, c in enumerate(near)]


def test_clusters_of_embeddings(spark, tmp_path):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 1, (12, 64))
    rows = [(i, np.float32(middles[i % 12] + rng.normal(0, 0.2, 64)).tolist()) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1]) for i in range(200)]  # copies, and so ties
    rows += [(900, None), (901, []), (902, [0.0] * 63), (903, [None] + [0.0] * 63), (904, [float("nan")] * 64), (905, [float("-inf")] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in queries.embedding_clusters(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(plain_clusters(rows, 40, 5))


def test_tree_search_equals_comparing_with_all():
    rng = np.random.default_rng(5)
    for k, spread in ((1, 4), (9, 4), (300, 4), (60, 1 << 24)):
        centroids = rng.integers(-spread, spread, (k, 6))
        rows = rng.integers(-spread, spread, (500, 6))
        distance = ((rows[:, None] - centroids) ** 2).sum(2)
        number, least = centroid_clusters.nearest(rows, centroids, centroid_clusters.build_tree(centroids))
        assert (number == distance.argmin(1)).all() and (least == distance.min(1)).all()


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "y")], "vec_id long, embedding array<double>, cluster string")
    found, centroids = centroid_clusters.cluster(rows, size=2, k=5, rounds=2)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 0)] and len(centroids) == 2
    none, centroids = centroid_clusters.cluster(rows.limit(0), size=2, k=5, rounds=2)
    assert centroid_clusters.with_inertia(none, centroids).count() == 0


def plain_code_length(text: str, lang: str, docs: list[tuple]) -> float:
    """Bits of ``text`` by the counts of ``docs``, byte by byte."""
    low = lambda t: bytes(b + 32 if 65 <= b <= 90 else b for b in t.encode())
    seen: dict = {}
    for t, x in docs:
        data = b"\0" * 4 + low(t)
        for i in range(4, len(data) if x == lang else 0):
            for k in range(5):
                follow = seen.setdefault(data[i - k : i], {})
                follow[data[i]] = follow.get(data[i], 0) + 1
    data, bits = b"\0" * 4 + low(text), 0.0
    for i in range(4, len(data)):
        for k in range(4, -2, -1):
            if k < 0:
                bits += 8
                break
            follow = seen.get(data[i - k : i])
            if follow is None:
                continue
            total = sum(follow.values()) + len(follow)
            if data[i] in follow:
                bits -= np.log2(follow[data[i]] / total)
                break
            bits -= np.log2(len(follow) / total)
    return bits


def test_code_lengths_equal_the_plain_coder(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOW", 7)  # texts reach across windows
    docs = [("The stone, the river", "en"), ("", "en"), ("der Stein und der Fluss", "de"), ("ab", "en"), ("Öl über", "de"), (None, "de")]
    model = language_id.train(spark.createDataFrame([*docs, ("no language", None)], "text string, lang string"))
    assert model[0] == ["de", "en"]
    texts = ["the Stone", "", "x", "über den Fluss", "s", "ünd\0!"]
    known = [d for d in docs if d[0]]
    memory: dict = {}
    for _ in range(2):  # costs are taken from memory the second time
        found = language_id.code_lengths(pa.array(texts), model, memory) / (1 << 16)
        want = [[plain_code_length(t, lang, known) for t in texts] for lang in model[0]]
        assert np.allclose(found, want, atol=1e-3)


def test_language_of_held_out_documents(spark, tmp_path):
    rng = random.Random(7)
    stems = {"en": "the and with land stone river of ing", "de": "der und mit stein fluss ung ich ein", "fr": "le et avec pierre fleuve eau que une"}
    text = lambda lang: " ".join(rng.choice(stems[lang].split()) for _ in range(rng.randrange(3, 60)))
    langs = [rng.choice(list(stems)) for _ in range(300)]
    rows = [(i, text(lang), lang, "s", 1, "", 0) for i, lang in enumerate(langs)]
    rows += [(1000, None, "en", None, 0, "", 0), (1001, "12 !? 🙂", "en", None, 0, "", 0), (1002, "the land " * 60_000, None, None, 0, "", 0), rows[0]]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_languages(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    found = {r["doc_id"]: r for r in got}
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in got)
    held_out = [i for i in range(300) if found[i]["held_out"]]
    assert np.mean([found[i]["lang_pred"] == langs[i] for i in held_out]) > 0.97
    assert (found[1000]["lang_pred"], found[1001]["lang_pred"], found[1002]["lang_pred"]) == ("und", "und", "en")


def test_without_any_language(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.identify(docs, language_id.train(docs)).collect()] == [(1, "und", 0.0)]
