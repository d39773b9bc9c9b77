"""Near-duplicate groups by exact Jaccard similarity of word shingles.

A set of shingles is folded into a parity sketch: each shingle goes to one of
the sketch's words and is XORed into it. A shingle that only one of two sets
has changes one word, so the number of differing words never exceeds the sets'
symmetric difference. Similar sets have a small one; with more words than it
can reach, some words must be equal (pigeonhole). Documents therefore meet by
equal words, within bands of similar set size, and no similar pair is missed.
The same bound tells how many of a document's words any similar one must have;
a document that meets others by fewer, say by one common passage, is left out.

Documents that meet are compared through a common leader. Their differences
from the leader's set give the exact similarity of every two of them, at the
cost of a few values per document instead of whole sets. Those linked to the
leader are one group already, so only the others are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyhook.llm.stored import stored
from storyhook.llm.text_arrays import chunks, mix, shingle_sets
from storyhook.operators.components import edge_components
from storyhook.session import run_dir

# Documents of one leader that a task compares at once.
BLOCK = 1024
_SALT = np.uint64(0xA0761D6478BD642F)


class Bands:
    """Set sizes cut into bands, and the sketch words each band needs.

    A pair lies in one band or in two that touch; then the smaller document
    also takes part in the band above its own.
    """

    def __init__(self, percent: int):
        self.percent = percent
        tops = [2]
        while tops[-1] < 1 << 40:
            # Wide enough that a similar pair never skips a band.
            tops.append(max(tops[-1] * 3 // 2 + 1, -(-tops[-1] * 100 // percent)))
        self.top = np.array(tops, np.int64)  # a band holds sizes below its top
        # The largest symmetric difference of a similar pair in the band.
        self.reach = 2 * (self.top - 1) * (100 - percent) // (100 + percent)
        # Spare words let sets leave out words that no shingle fell into.
        self.spare = np.where(self.reach > 0, self.reach // 7 + 1, 0)
        self.words = self.reach + 1 + self.spare

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.top, sizes, "right")

    def also_above(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        return sizes * 100 >= self.top[band] * self.percent


def sketch_keys(shingles: np.ndarray, sizes: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of each set, how many each has, and how many of them a similar
    set must have too. ``shingles`` holds the sorted hashes of all sets,
    ``sizes`` their numbers. The lowest bit of a key tells odd bands from even
    ones, and so the two bands of a set; the last result has a column for each.
    """
    row_of = np.repeat(np.arange(len(sizes)), sizes)
    folded = mix(shingles ^ _SALT)
    keys, rows = [], []
    needed = np.ones((len(sizes), 2), np.int64)
    own = bands.of(sizes)
    for above in (False, True):
        band = own + above
        takes_part = (sizes > 0) & (bands.also_above(sizes, own) if above else True)
        use = takes_part[row_of]
        row, value = row_of[use], folded[use]
        if not len(row):
            continue
        # Sorted hashes fall into the sketch's words in order.
        word = ((shingles[use] >> np.uint64(32)) * bands.words[band[row]].astype(np.uint64)) >> np.uint64(32)
        first = np.ones(len(row), bool)
        first[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(first)
        parity, row, word = np.bitwise_xor.reduceat(value, at), row[at], word[at]
        # A set with more empty words than spare ones meets others by them too.
        filled = np.bincount(row, minlength=len(sizes))
        # A similar set differs in so many shingles, and so words, at most.
        apart = np.minimum(bands.reach[band], sizes * (100 - bands.percent) // bands.percent)
        at = np.flatnonzero(takes_part)
        needed[at, band[at] % 2] = np.maximum(1, filled - apart)[at]
        for r in np.flatnonzero(takes_part & (bands.words[band] - filled > bands.spare[band])):
            missing = np.setdiff1d(np.arange(bands.words[band[r]], dtype=np.uint64), word[row == r])
            parity, row, word = np.append(parity, np.zeros(len(missing), np.uint64)), np.append(row, np.full(len(missing), r)), np.append(word, missing)
        in_band = band[row].astype(np.uint64)
        key = mix(parity ^ mix(word * np.uint64(64) + in_band))
        keys.append(key >> np.uint64(1) << np.uint64(1) | in_band % np.uint64(2))
        rows.append(row)
    if not keys:
        return np.empty(0, np.uint64), np.zeros(len(sizes), np.int64), needed
    key, row = np.concatenate(keys), np.concatenate(rows)
    return key[np.argsort(row, kind="stable")], np.bincount(row, minlength=len(sizes)), needed


def _sets_id(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One value per set, equal for equal sets."""
    ends = np.concatenate([[0], np.cumsum(mix(shingles ^ np.uint64(1)))]).astype(np.uint64)
    at = np.concatenate([[0], np.cumsum(sizes)])
    return mix(ends[at[1:]] - ends[at[:-1]] + sizes.astype(np.uint64))


def sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, node, keys, needed`` of every row of ``docs`` (``doc_id,
    text``). Documents with equal sets share a ``node``."""
    bands = Bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                shingles, sizes = shingle_sets(data, offsets, words)
                keys, counts, needed = sketch_keys(shingles, sizes, bands)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(keys.view(np.int64)))
                columns = [batch.column("doc_id").slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(_sets_id(shingles, sizes).view(np.int64)), lists, pa.array(list(needed))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "keys", "needed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, node long, keys array<long>, needed array<long>")


def _differences(pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Whether ``text`` and ``leader_text`` are ``linked``, and the shingles that
    only one of them has. These are null where the document met nobody but the
    leader, and such a document is left out unless it is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders: dict[int, np.ndarray] = {}
        for batch in batches:
            out: dict[str, list] = {"leader": [], "node": [], "linked": [], "n": [], "differs": []}
            members = _sets(batch.column("text"), words)
            heads = batch.column("leader").to_pylist()
            crowds = batch.column("crowd").to_pylist()
            for i, (leader, node, own, crowd) in enumerate(zip(heads, batch.column("node").to_pylist(), members, crowds)):
                if leader not in leaders:
                    # Rows of a leader come together after the join.
                    leaders = {leader: next(_sets(batch.column("leader_text").slice(i, 1), words))}
                differs = np.setxor1d(own, leaders[leader], True)
                union = (len(own) + len(leaders[leader]) + len(differs)) // 2
                linked = 100 * (union - len(differs)) >= percent * union
                if not crowd and not linked:
                    continue
                out["leader"].append(leader)
                out["node"].append(node)
                out["linked"].append(linked)
                out["n"].append(len(own))
                out["differs"].append(differs.tobytes() if crowd else None)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("leader", pa.int64()), ("node", pa.int64()), ("linked", pa.bool_()), ("n", pa.int64()), ("differs", pa.binary())]))

    return pairs.select("leader", "node", "crowd", "text", "leader_text").mapInArrow(run, "leader long, node long, linked boolean, n long, differs binary")


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, data, offsets in chunks(column):
        shingles, sizes = shingle_sets(data, offsets, words)
        yield from np.split(shingles, np.cumsum(sizes)[:-1])


def _common(differs: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the given sets share."""
    of = np.repeat(np.arange(len(differs)), [len(d) for d in differs])
    values, at, times = np.unique(np.concatenate(differs), return_inverse=True, return_counts=True)
    shared = times[at] > 1
    column = np.cumsum(times > 1) - 1
    of, at = of[shared], column[at[shared]]
    total = np.zeros((len(differs), len(differs)), np.float32)
    width = 4096
    for lo in range(0, int((times > 1).sum()), width):
        here = (at >= lo) & (at < lo + width)
        has = np.zeros((len(differs), width), np.float32)
        has[of[here], at[here] - lo] = 1
        total += has @ has.T
    return total


def _links(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        """A spanning set of the links between the documents of one block."""
        n = block["n"].to_numpy()
        differs = [np.frombuffer(d, np.uint64) for d in block["differs"]]
        size = np.array([len(d) for d in differs])
        apart = size[:, None] + size[None, :] - 2 * _common(differs).astype(np.int64)
        both = (n[:, None] + n[None, :] - apart) // 2
        linked = 100 * both >= percent * (both + apart)
        node, left = block["node"].to_numpy(), np.ones(len(block), bool)
        a, b = [], []
        while left.any():
            at = int(np.argmax(left))
            left[at] = False
            reached = [at]
            while reached:
                at = reached.pop()
                fresh = np.flatnonzero(linked[at] & left)
                left[fresh] = False
                reached += fresh.tolist()
                a += [node[at]] * len(fresh)
                b += node[fresh].tolist()
        return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return run


def _blocks(members: DataFrame, path: str) -> DataFrame:
    """Deal each leader's documents into blocks so that every one not linked to
    the leader meets all others in one of them.

    Documents of either kind are cut into parts, first those not linked. Each
    of these parts forms a block with every other part. Few documents are one
    block, and a leader that all are linked to has none.
    """
    compared = members.where("differs is not null")
    parts = lambda n: F.ceil(n * 2 / BLOCK).cast("int")
    apart, linked = F.count_if(~F.col("linked")), F.count_if("linked")
    counts = compared.groupBy("leader").agg(parts(apart).alias("apart"), parts(linked).alias("near"), (F.count("*") <= BLOCK).alias("few")).where("apart > 0")
    part = F.pmod(F.xxhash64("node"), F.when(F.col("linked"), F.col("near")).otherwise(F.col("apart"))).cast("int")
    last = F.when(F.col("linked"), F.col("apart")).otherwise(F.col("apart") + F.col("near")) - 1
    others = F.filter(F.sequence(F.lit(0), last), lambda p: p != F.col("part"))
    return (
        # Stored, so that Spark knows how few leaders are left.
        compared.join(stored(counts, path), "leader")
        .withColumn("part", F.when(F.col("few"), 0).otherwise(part + F.when(F.col("linked"), F.col("apart")).otherwise(0)))
        .withColumn("other", F.explode(F.when(F.col("few"), F.array(F.lit(0))).otherwise(others)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        # After a join by leader, all blocks of a leader would stay in one task.
        .repartition("leader", "low", "high")
    )


def _enough(meetings: DataFrame, sketches: DataFrame) -> DataFrame:
    """``meetings`` of the documents that have enough words in common with
    others, in the band of the meeting, to be similar to one of them."""
    odd = F.col("key").bitwiseAND(1).cast("int").alias("odd")
    needed = sketches.where("n_shingles > 0").groupBy("node").agg(F.first("needed").alias("needed"))
    found = meetings.groupBy("node", odd).agg(F.count("*").alias("found")).join(needed, "node")
    kept = found.where(F.col("found") >= F.get("needed", F.col("odd"))).select("node", "odd")
    return meetings.select("*", odd).join(kept, ["node", "odd"]).select("key", "node")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that links connect.

    ``docs`` has ``doc_id, text``. A document's set holds its distinct runs of
    ``words`` words (A-Z lower-cased, split at blanks), or all its words as one
    run when it has fewer. Two documents are linked when their sets' Jaccard
    similarity is at least ``percent`` hundredths. Returns ``doc_id,
    n_shingles, component_id``: the smallest document id that links lead to.

    Documents without words, or with a null text, are linked with nothing.
    Rows with equal sets are one node, so copies cost nothing; an empty input
    gives no rows. Shingles are compared by 64-bit hashes.
    """
    folder = run_dir(docs.sparkSession, "parity-join")
    sketches = stored(sketch(docs, words, percent), f"{folder}/sketches")
    keys = sketches.select(F.explode("keys").alias("key"), "node")
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    # Stored by itself: either shuffle of all keys is gone before the next.
    shared = stored(shared, f"{folder}/shared-keys")
    meetings = _enough(stored(keys.join(shared, "key").distinct(), f"{folder}/equal-words"), sketches)
    meetings = stored(meetings, f"{folder}/meetings")
    # The document that meets most others leads: few leaders, small differences.
    popular = meetings.groupBy("node").agg(F.count("*").alias("n"))
    leaders = meetings.join(popular, "node").groupBy("key").agg(F.max(F.struct("n", "node"))["node"].alias("leader"), F.count("*").alias("met")).where("met > 1")
    leaders = leaders.select("key", "leader", (F.col("met") > 2).alias("crowd"))
    pairs = stored(meetings.join(leaders, "key").groupBy("leader", "node").agg(F.max("crowd").alias("crowd")), f"{folder}/pairs")

    sources = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = pairs.select("node").distinct().join(sources, "node")
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("node", "text"), f"{folder}/texts")
    compared = pairs.join(texts, "node").join(texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader")
    members = stored(_differences(compared, words, percent), f"{folder}/differences")
    found = _blocks(members, f"{folder}/blocks").groupBy("leader", "low", "high").applyInPandas(_links(percent), "a long, b long")
    links = stored(members.where("linked").select(F.col("leader").alias("a"), F.col("node").alias("b")).union(found), f"{folder}/links")
    groups = edge_components(links)

    grouped = sources.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("node", "component_id")
    return sketches.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
