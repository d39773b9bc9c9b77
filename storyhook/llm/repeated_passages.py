"""Removal of passages that an earlier document already has.

A byte goes when a string of ``length`` bytes that covers it also starts in a
document with a smaller id. Finding such strings is a bounded suffix sort over
a difference cover, that is, a sample of positions with this property: wherever
two equal strings stand, both have a sample at the same place inside.

* The cover is chosen by content: a string's sample is its inner substring
  with the smallest hash. Neighbouring strings mostly share it, so one row
  stands for a run of about a dozen strings.
* Runs get a name, equal for equal runs, and are sorted by sample, name and
  document. Of equal runs all but the first document's go (:func:`_resolve`).
* What remains are runs that share a sample but not their whole text. Only
  for them the text is fetched, and their strings are compared in the order of
  their documents (:func:`_settle`).

Strings are compared by 64-bit hashes together with their sample's hash. Only
numbers are shuffled for most of the text, and each step's shuffle is removed
before the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyhook.llm.stored import stored
from storyhook.llm.text_arrays import buffers, chunks, mix
from storyhook.session import run_dir

LENGTH = 50
# Compared runs that are given their text at once.
_RUNS = 20_000

_ODD = np.uint64(0xD6E8FEB86659FD93)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left * _ODD + right
    return both ^ (both >> np.uint64(29))


def _string_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every position: the hash of the string that starts there, and the
    smallest hash of its inner substrings."""
    half, size = _BYTE[data], 1
    while size * 4 <= length:
        half, size = _pair(half[:-size], half[size:]), size * 2
    whole = _pair(half[:-size], half[size:])
    count = len(data) - length + 1
    strings = _pair(whole[:count], whole[length - 2 * size : length - 2 * size + count])
    # Inner substrings are three quarters of the largest power of two long.
    inner = size + size // 2
    least = mix(_pair(half[: -(size // 2)], half[size // 2 :]) if size > 1 else half)
    window, reach = length - inner + 1 if size > 1 else length, 1
    while reach * 2 <= window:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    return strings, np.minimum(least[:count], least[window - reach : window - reach + count])


def _samples(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one sample: ``row``, ``at`` (first
    string's place in ``data``), ``strings`` in the run, ``core`` (the
    sample's hash) and ``name`` (equal for equal runs)."""
    if len(data) < length:
        return {k: np.empty(0, np.int64) for k in ("row", "at", "strings")} | {k: np.empty(0, np.uint64) for k in ("core", "name")}
    strings, least = _string_hashes(data, length)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(strings)]
    place = np.flatnonzero(np.arange(len(strings)) + length <= offsets[1:][row])
    core, row = least[place], row[place]
    fresh = np.ones(len(place), bool)
    fresh[1:] = (core[1:] != core[:-1]) | (row[1:] != row[:-1])
    # The first and last string of a run cover all of it up to this size.
    starts = np.flatnonzero(fresh)
    fresh |= (np.arange(len(place)) - np.repeat(starts, np.diff(np.append(starts, len(place))))) % (length - 2) == 0
    starts = np.flatnonzero(fresh)
    count = np.diff(np.append(starts, len(place)))
    first = place[starts]
    name = mix(_pair(strings[first], strings[first + count - 1]) + count.astype(np.uint64))
    return {"row": row[starts], "at": first, "strings": count, "core": core[starts], "name": name}


def _of_batch(batch: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Samples of a whole batch, with ``at`` counted from the row's start."""
    found = []
    for first, data, offsets in chunks(batch.column("text")):
        part = _samples(data, offsets, length)
        part["at"] = part["at"] - offsets[part["row"]]
        part["row"] = part["row"] + first
        found.append(part)
    return {k: np.concatenate([p[k] for p in found]) for k in found[0]} if found else _samples(np.empty(0, np.uint8), np.zeros(1, np.int64), length)


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the keys."""
    fresh = np.ones(len(keys[0]), bool)
    fresh[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return fresh


def _last_true(marks: np.ndarray) -> np.ndarray:
    """For every place the last one up to it that is marked."""
    return np.maximum.accumulate(np.where(marks, np.arange(len(marks)), 0))


_RUN_COLUMNS = "core long, name long, doc long, twin long, at long, strings long"


def _list_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All runs of a batch. Of equal ones only the first document's are
        compared with other batches. The others are known to go; neighbours
        among them are joined, and they have no name."""
        for batch in batches:
            found = _of_batch(batch, length)
            core, name, row = found["core"], found["name"], found["row"]
            if not len(row):
                continue
            doc = batch.column("doc").to_numpy()[row]
            order = np.lexsort((doc, name, core))
            gone = np.empty(len(row), bool)
            gone[order] = doc[order] > doc[order][_last_true(_firsts(core[order], name[order]))]
            opens = np.flatnonzero(~gone | _firsts(gone, row))
            strings = np.add.reduceat(found["strings"], opens)
            gone, row, doc = gone[opens], row[opens], doc[opens]
            # Rows that are known to go are dealt out evenly.
            core = np.where(gone, mix(name[opens] + doc.view(np.uint64)), core[opens]).view(np.int64)
            columns = [core, pa.array(name[opens].view(np.int64), mask=gone), doc, batch.column("twin").to_numpy()[row], found["at"][opens], strings]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "name", "doc", "twin", "at", "strings"])

    return run


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide on runs sorted by sample, name and document.

    Runs that an earlier document has go: they are returned without a
    ``core``. The first document's runs are returned to be compared if their
    sample also has runs of another name, and left out if not.
    """
    names = ["core", "doc", "twin", "at", "strings"]
    # The end of the last batch: its sample, name and the name's first
    # document, whether the sample has several names, and runs that wait to
    # see whether it has.
    last, several = None, False
    waiting = {k: np.empty(0, np.int64) for k in [*names, "name"]}
    for batch in batches:
        known = batch.column("name").is_null().to_numpy(zero_copy_only=False)
        rows = {k: batch.column(k).drop_null().to_numpy() if k == "name" else batch.column(k).to_numpy() for k in [*names, "name"]}
        gone = [{k: rows[k][known] for k in names}]
        rows = {k: np.concatenate([waiting[k], v if k == "name" else v[~known]]) for k, v in rows.items()}
        compared = {k: v[:0] for k, v in rows.items()}
        core, name, doc = rows["core"], rows["name"], rows["doc"]
        if len(core):
            fresh_core, fresh = _firsts(core), _firsts(core, name)
            first = doc[_last_true(fresh)]
            group = np.cumsum(fresh_core) - 1
            crowd = np.bincount(group[fresh]) > 1
            if last and core[0] == last[0]:
                if name[0] == last[1]:
                    first[: np.append(np.flatnonzero(fresh), len(core))[1]] = last[2]
                crowd[0] |= several or name[0] != last[1]
            later = doc > first
            gone.append({k: rows[k][later] for k in names})
            last, several = (core[-1], name[-1], first[-1]), bool(crowd[-1])
            waits = ~later & (group == group[-1]) & (not several)
            waiting = {k: v[waits] for k, v in rows.items()}
            picked = ~later & crowd[group]
            compared = {k: v[picked] for k, v in rows.items()}
        out = {k: np.concatenate([*(g[k] for g in gone), compared[k]]) for k in names}
        settled = np.arange(len(out["doc"])) < len(out["doc"]) - len(compared["doc"])
        yield pa.RecordBatch.from_arrays([pa.array(out["core"], mask=settled), *(pa.array(out[k]) for k in names[1:])], names)


def _with_content(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give runs to be compared their text, a few at a time."""
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            runs = batch.column("runs")
            row = np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy())
            runs = runs.flatten()
            core, at, strings = (runs.field(k).to_numpy() for k in ("core", "at", "strings"))
            for i in range(0, len(row), _RUNS):
                part = slice(i, i + _RUNS)
                size = strings[part] + length - 1
                ends = np.concatenate([[0], np.cumsum(size)])
                content = data[np.arange(ends[-1]) + np.repeat(offsets[row[part]] + at[part] - ends[:-1], size)]
                contents = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)])
                of = pa.array(row[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core[part]), batch.column("doc").take(of), batch.column("twin").take(of), pa.array(at[part]), pa.array(strings[part]), contents],
                    ["core", "doc", "twin", "at", "strings", "content"],
                )

    return run


def _settle(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings to remove, from runs sorted by sample and document. Strings
        of the sample that a batch ends with are remembered for the next."""
        last_core, last_keys, last_docs = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            core, doc, twin, at, count = (batch.column(c).to_numpy() for c in ("core", "doc", "twin", "at", "strings"))
            if not len(core):
                continue
            data, begins = buffers(batch.column("content"))
            ends = np.cumsum(count)
            of = np.repeat(np.arange(len(count)), count)
            inside = np.arange(ends[-1]) - np.repeat(ends - count, count)
            keys = mix(core.view(np.uint64))[of] ^ _string_hashes(data, length)[0][begins[of] + inside]
            if core[0] != last_core:
                last_keys, last_docs = last_keys[:0], last_docs[:0]
            keys, docs = np.concatenate([last_keys, keys]), np.concatenate([last_docs, doc[of]])
            order = np.argsort(keys, kind="stable")
            fresh = _firsts(keys[order])
            first = np.empty(len(order), np.int64)
            first[order] = docs[order][_last_true(fresh)]
            old = len(last_keys)
            gone = (docs > first)[old:]
            keep = np.zeros(len(order), bool)
            keep[order[fresh]] = True
            keep[old:] &= core[of] == core[-1]
            keep[:old] &= core[-1] == core[0]
            last_core, last_keys, last_docs = core[-1], keys[keep], docs[keep]
            # Removed strings that follow one another are one row.
            opens, closes = gone.copy(), gone.copy()
            joined = gone[1:] & gone[:-1] & (of[1:] == of[:-1])
            opens[1:] &= ~joined
            closes[:-1] &= ~joined
            place = at[of] + inside
            columns = [doc[of][opens], twin[of][opens], place[opens], place[closes] - place[opens] + 1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc", "twin", "at", "strings"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        spans = batch.column("spans")
        kept, runs = [], []
        for i, span in enumerate(spans):
            text = data[offsets[i] : offsets[i + 1]]
            if span.is_valid:
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, span.values.field("start").to_numpy(), 1)
                np.add.at(change, span.values.field("end").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                text = text[~gone]
                runs.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            else:
                runs.append([])
            kept.append(text.tobytes())
        removed = pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), removed, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def _identified(docs: DataFrame, path: str) -> DataFrame:
    """``doc, twin, text`` of every row. ``twin`` tells rows with one id but
    different texts apart."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    # Few as a rule, which Spark knows once they are stored.
    repeated = stored(texts.where("doc is not null").groupBy("doc").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc").alias("_doc")), path)
    twin = F.when(F.col("_doc").isNotNull(), F.xxhash64("text")).otherwise(F.lit(0))
    return texts.join(repeated, texts["doc"] == repeated["_doc"], "left").select("doc", twin.cast("long").alias("twin"), "text")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut repeated passages out of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_bytes, removed, kept``: the size of the UTF-8 text,
    the removed byte ranges (``start`` and exclusive ``end``) and the bytes
    left, which may begin or end inside a character. ``length`` is at least 8.
    Strings are judged on the input, overlaps count, and no string crosses
    documents. Null texts count as empty; a document without an id is kept
    whole, and rows that share an id lose nothing to each other. Other columns
    are ignored.
    """
    path = run_dir(docs.sparkSession, "repeated-passages")
    texts = _identified(docs, f"{path}/repeated-ids")
    named = texts.where("doc is not null")
    runs = named.mapInArrow(_list_runs(length), _RUN_COLUMNS).repartition("core").sortWithinPartitions("core", "name", "doc")
    resolved = stored(runs.mapInArrow(_resolve, "core long, doc long, twin long, at long, strings long"), f"{path}/resolved")
    wanted = resolved.where("core is not null").groupBy("doc", "twin").agg(F.collect_list(F.struct("core", "at", "strings")).alias("runs"))
    compared = (
        named.join(stored(wanted, f"{path}/compared"), ["doc", "twin"])
        .select("doc", "twin", "text", "runs")
        .mapInArrow(_with_content(length), "core long, doc long, twin long, at long, strings long, content binary")
        .repartition("core")
        .sortWithinPartitions("core", "doc")
    )
    gone = ["doc", "twin", "at", "strings"]
    settled = stored(compared.mapInArrow(_settle(length), "doc long, twin long, at long, strings long"), f"{path}/settled")
    spans = resolved.where("core is null").select(gone).union(settled.select(gone))
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("strings") + (length - 1)).alias("end"))
    by_doc = spans.groupBy(F.col("doc").alias("_doc"), F.col("twin").alias("_twin")).agg(F.collect_list(span).alias("spans"))
    return (
        texts.join(by_doc, (F.col("doc") == F.col("_doc")) & (F.col("twin") == F.col("_twin")), "left")
        .select(F.col("doc").alias("doc_id"), "text", "spans")
        .mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    )
