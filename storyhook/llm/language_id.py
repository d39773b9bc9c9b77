"""Language identification by how well a text compresses.

Every language has a tree of byte contexts, as in compression by partial
matching: for each run of up to four bytes the tree knows which bytes followed
it in that language and how often. A text's code length is the number of bits
that a coder with those frozen statistics needs. For each byte it starts at the
longest known context; where the byte never followed that context, it pays for
an escape and goes on with one byte less. The language with the shortest code
wins.

With frozen statistics a byte's cost depends on itself and the four bytes
before it only, so each such run of five bytes is worked out once per task.
Lengths are whole numbers of 1/65536 bit: sums are exact and do not depend on
how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyhook.llm.stored import stored
from storyhook.llm.text_arrays import buffers
from storyhook.session import run_dir

# Bytes of the longest context.
ORDER = 4
# A context's byte is kept when it stands for one in so many bytes of its
# language at least. That bounds the model, which every task gets a copy of:
# each of the five levels of a language's tree has at most so many entries.
LEAST_SHARE = 1 << 16
MAX_LANGUAGES = 1000
UNKNOWN = "und"

_UNIT = 1 << 16
_WINDOW = 1 << 18
# Costs remembered per task, over all languages.
_REMEMBERED = 1 << 23
# Distinct runs counted in a task before they are passed on.
_COUNTED = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every byte (A-Z lower-cased) with the ``ORDER`` bytes before it in its
    text, packed into one number, the byte itself lowest. Bytes before the
    text's start are 0. Yields the place of the first byte and the runs, a
    limited number at a time, however long a text is."""
    for low in range(0, len(data), _WINDOW):
        high = min(low + _WINDOW, len(data))
        first = max(low - ORDER, 0)
        near = _LOWER[data[first:high]].astype(np.uint64)
        runs = near[low - first :].copy()
        for back in range(1, ORDER + 1):
            missing = max(back - low, 0)
            runs[missing:] |= near[low - first - back + missing : len(near) - back] << np.uint64(8 * back)
        starts = offsets[np.searchsorted(offsets, first) : np.searchsorted(offsets, high)]
        for place in range(ORDER):
            at = starts + place - low
            at = at[(at >= 0) & (at < len(runs))]
            runs[at] &= np.uint64((1 << 8 * (place + 1)) - 1)
        yield low, runs


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of bytes occurs per language."""
    codes: dict[str, int] = {}
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        runs = np.concatenate([runs for runs, _ in found])
        order = np.argsort(runs, kind="stable")
        at = np.flatnonzero(np.append(True, np.diff(runs[order]) > 0))
        return runs[order][at], np.add.reduceat(np.concatenate([n for _, n in found])[order], at)

    def rows(runs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        lang = pa.array(list(codes), pa.string()).take(pa.array((runs >> np.uint64(40)).astype(np.int64)))
        packed = (runs & np.uint64((1 << 40) - 1)).astype(np.int64)
        return pa.RecordBatch.from_arrays([lang, pa.array(packed), pa.array(n)], ["lang", "run", "n"])

    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        code = np.array([codes.setdefault(x, len(codes)) for x in batch.column("lang").to_pylist()], np.uint64)
        for low, runs in byte_runs(data, offsets):
            inside = np.diff(np.clip(offsets, low, low + len(runs)))
            found.append(np.unique(runs | np.repeat(code, inside) << np.uint64(40), return_counts=True))
            if sum(len(runs) for runs, _ in found) > _COUNTED:
                found = [merged()]
                if len(found[0][0]) > _COUNTED // 2:
                    yield rows(*found.pop())
    if found:
        yield rows(*merged())


def train(docs: DataFrame) -> tuple:
    """Count the contexts of all ``docs`` (``text, lang``) per language.

    Rows without a language or text teach nothing. Returns plain arrays for
    :func:`identify`: the languages in order, then the sorted keys and costs
    of bytes in their contexts, and of escapes from contexts.
    """
    folder = run_dir(docs.sparkSession, "language-contexts")
    runs = docs.where("lang is not null and text != ''").select("lang", "text").mapInArrow(_count, "lang string, run long, n long")
    runs = stored(runs.groupBy("lang", "run").agg(F.sum("n").alias("n")), f"{folder}/runs")
    sizes = runs.groupBy("lang").agg(F.sum("n").alias("size"))
    suffix = lambda k: F.struct(F.lit(k).alias("level"), F.col("run").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("node"))
    nodes = runs.select("lang", "n", F.inline(F.array(*(suffix(k) for k in range(ORDER + 1))))).groupBy("lang", "level", "node").agg(F.sum("n").alias("n"))
    contexts = nodes.groupBy("lang", "level", F.shiftright("node", 8).alias("context")).agg(
        F.collect_list(F.struct("node", "n")).alias("followers"),  # one for each byte value at most
        F.sum("n").alias("seen"),
        F.count("*").alias("distinct"),
    )
    kept = contexts.join(sizes, "lang").select("lang", "level", "context", "seen", "distinct", F.inline(F.filter("followers", lambda f: f["n"] * LEAST_SHARE >= F.col("size"))))
    table = kept.toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; at most {MAX_LANGUAGES} are supported")
    number = {x: i for i, x in enumerate(languages)}
    lang = np.array([number[x] for x in table.column("lang").to_pylist()], np.uint64)
    level, node, context, n, seen, distinct = (table.column(c).to_numpy() for c in ("level", "node", "context", "n", "seen", "distinct"))
    above = lang << np.uint64(48) | level.astype(np.uint64) << np.uint64(40)
    bits = lambda share: np.rint(-np.log2(share) * _UNIT).astype(np.int64)
    node_keys = above | node.astype(np.uint64)
    order = np.argsort(node_keys)
    context_keys, first = np.unique(above | context.astype(np.uint64), return_index=True)
    return languages, node_keys[order], bits(n / (seen + distinct))[order], context_keys, bits(distinct / (seen + distinct))[first]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def run_costs(runs: np.ndarray, model: tuple) -> np.ndarray:
    """Code length of each run's last byte, one row per language."""
    languages, node_keys, node_costs, context_keys, escapes = model
    costs = np.zeros((len(languages), len(runs)), np.int64)
    for i, cost in enumerate(costs):
        open_ = np.arange(len(runs))
        for level in range(ORDER, -1, -1):
            above = np.uint64(i << 48 | level << 40)
            here = runs[open_]
            context, known = _find(context_keys, above | here >> np.uint64(8) & np.uint64((1 << 8 * level) - 1))
            node, follows = _find(node_keys, above | here & np.uint64((1 << 8 * (level + 1)) - 1))
            cost[open_] += np.where(follows, node_costs[node], np.where(known, escapes[context], 0))
            open_ = open_[~follows]
        cost[open_] += 8 * _UNIT  # any byte value
    return costs


def code_lengths(column: pa.Array, model: tuple, memory: dict) -> np.ndarray:
    """Code length of every text in 1/65536 bit, one row per language.
    ``memory`` is a dict that keeps costs for the next call."""
    languages = model[0]
    if not memory:
        slots = 1 << (_REMEMBERED // len(languages)).bit_length() - 1
        memory |= {"runs": np.full(slots, ~np.uint64(0)), "costs": np.zeros((len(languages), slots), np.int32)}
    known, costs = memory["runs"], memory["costs"]
    shift = np.uint64(65 - len(known).bit_length())
    data, offsets = buffers(column)
    total = np.zeros((len(languages), len(offsets) - 1), np.int64)
    for low, runs in byte_runs(data, offsets):
        slot = (runs * _SPREAD >> shift).astype(np.int64)
        fresh = np.flatnonzero(known[slot] != runs)
        distinct, which = np.unique(runs[fresh], return_inverse=True)
        found = run_costs(distinct, model)
        edges = np.clip(offsets, low, low + len(runs)) - low
        for i in range(len(languages)):
            cost = costs[i][slot]
            cost[fresh] = found[i][which]
            total[i] += np.diff(np.concatenate([[0], np.cumsum(cost, dtype=np.int64)])[edges])
        # Of runs that fall into one slot, the same one must stay everywhere.
        place, one = np.unique((distinct * _SPREAD >> shift).astype(np.int64), return_index=True)
        known[place], costs[:, place] = distinct[one], found[:, one]
    return total


def identify(docs: DataFrame, model: tuple) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id,
    text``).

    ``score`` is the probability of the language among all learned ones when
    each is equally likely beforehand. Of equal code lengths the first
    language by name wins. A text that is null or has no letter is ``und``
    with score 0, as is every text when no language was learned. Other columns
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if not model[0]:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded, see LEAST_SHARE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict = {}
        names = np.array([*shared.value[0], UNKNOWN], object)
        for batch in batches:
            text = batch.column("text")
            bits = code_lengths(text, shared.value, memory) / _UNIT
            best = bits.argmin(0)
            score = 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)
            none = text.is_null().to_numpy(zero_copy_only=False)
            best[none], score[none] = -1, 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
