"""SentencePiece encoding and decoding of whole batches in numpy.

A text is cut before each run of blanks. No piece of a vocabulary reaches
across such a cut, so each distinct word of a batch is segmented once. Words
of equal length advance together: at every end position, hashes of all
substrings that end there are looked up in the sorted hashes of the pieces,
and the best sum of scores with its piece is kept for the way back (Viterbi).

A vocabulary of unigram type gives the ids its library gives. Vocabularies of
byte-pair type store merge ranks instead of scores; their pieces are weighed by
the logarithm of the rank, which gives a valid segmentation into their ids that
can differ from the one their merges would lead to. Decoding restores any text
byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyhook.llm.text_arrays import buffers, chunks, mix

_BLANK = 0x20
# The character that stands for a blank in pieces.
_MARK = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
# Words of one length that advance together, in bytes.
GROUP_BYTES = 1 << 20
TEXT_BYTES = 1 << 22


@dataclass
class Vocabulary:
    """Pieces as arrays. ``keys`` are the sorted hashes of the ordinary
    pieces; ``ids`` and ``scores`` follow their order."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray  # lengths in bytes that pieces have
    byte_ids: np.ndarray  # piece of each single byte
    unknown: float  # score of a character that no piece covers
    piece_bytes: np.ndarray
    piece_ends: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model with byte fallback that leaves texts as they are (no
    normalisation) and puts a blank before each."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    byte_ids = np.array([i for i in ids if model.is_byte(i)])
    if len(byte_ids) != 256:
        raise ValueError("the vocabulary has no piece for every byte")
    text = [b"" if i in set(special) else model.id_to_piece(i).replace(_MARK, " ").encode() for i in ids]
    for value, i in enumerate(byte_ids):
        text[i] = bytes([value])
    plain = [i for i in ids if text[i] and not model.is_byte(i)]
    if any(b" " in text[i].lstrip(b" ") for i in plain):
        raise ValueError("pieces with a blank inside are not supported")
    scores = np.array([model.get_score(i) for i in plain])
    if (np.diff(scores[scores > -1e8]) == -1).mean() > 0.9:  # merge ranks
        scores = -np.log(np.arange(len(plain)) + 2.0)
    keys = np.array([_key(np.frombuffer(text[i], np.uint8)) for i in plain], np.uint64)
    order = np.argsort(keys)
    return Vocabulary(
        keys[order],
        np.array(plain)[order],
        scores[order],
        np.unique([len(text[i]) for i in plain]),
        byte_ids,
        float(scores.min()) - 10,
        np.frombuffer(b"".join(text), np.uint8),
        np.concatenate([[0], np.cumsum([len(t) for t in text])]),
    )


def _key(data: np.ndarray) -> np.uint64:
    return _prefixes(data[None, :])[0, -1]


def _prefixes(words: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of equally long words, the empty one first."""
    out = np.zeros((len(words), words.shape[1] + 1), np.uint64)
    for i in range(words.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + _BYTE[words[:, i]]
    return out


def _segment(words: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of equally long words, all in a row, and how many each has."""
    count, size = words.shape
    prefix = _prefixes(words)
    lengths = vocabulary.lengths[vocabulary.lengths <= size]
    powers = np.array([pow(int(_BASE), int(n), 1 << 64) for n in lengths], np.uint64)
    best = np.full((count, size + 1), -np.inf)
    best[:, 0] = 0
    back, piece = np.zeros((count, size + 1), np.int32), np.full((count, size + 1), -1, np.int32)
    # Bytes of the character that ends at each position.
    lead = (words & 0xC0) != 0x80
    starts = np.maximum.accumulate(np.where(lead, np.arange(size), 0), axis=1)
    whole = np.append(lead[:, 1:], np.ones((count, 1), bool), 1)
    every = np.arange(count)
    for end in range(1, size + 1):
        fit = lengths <= end
        begin = end - lengths[fit]
        wanted = prefix[:, end, None] - prefix[:, begin] * powers[fit]
        at = np.minimum(np.searchsorted(vocabulary.keys, wanted), len(vocabulary.keys) - 1)
        score = np.where(vocabulary.keys[at] == wanted, best[:, begin] + vocabulary.scores[at], -np.inf)
        top = score.argmax(1) if len(begin) else np.zeros(count, int)
        if len(begin):
            best[:, end], back[:, end], piece[:, end] = score[every, top], begin[top], vocabulary.ids[at[every, top]]
        # A character without a piece of its own is spelled in bytes.
        start = starts[:, end - 1]
        spelled = np.where(whole[:, end - 1], best[every, start] + vocabulary.unknown, -np.inf)
        use = spelled > best[:, end]
        best[use, end], back[use, end], piece[use, end] = spelled[use], start[use], -1
    # Walk back from the ends; each step marks the bytes where ids go.
    ids = np.full((count, size), -1, np.int32)
    at, rows = np.full(count, size), every
    while len(rows):
        start, found = back[rows, at], piece[rows, at]
        ids[rows[found >= 0], start[found >= 0]] = found[found >= 0]
        for r, a, b in zip(rows[found < 0], start[found < 0], at[found < 0]):
            ids[r, a:b] = vocabulary.byte_ids[words[r, a:b]]
        rows, at = rows[start > 0], start[start > 0]
    return ids[ids >= 0], (ids >= 0).sum(1)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of runs, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def encode_batch(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and how many each text has."""
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return np.empty(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
    data = np.insert(data, offsets[filled], _BLANK)
    begins = offsets[filled] + np.arange(len(filled))
    cut = data == _BLANK
    cut[1:] &= data[:-1] != _BLANK
    cut[begins] = True
    starts = np.append(np.flatnonzero(cut), len(data))
    distinct = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
    word_of = distinct.indices.to_numpy()
    text, ends = buffers(distinct.dictionary.cast(pa.string()))
    sizes = np.diff(ends)
    order = np.argsort(sizes, kind="stable")
    ids, counts = [], np.zeros(len(sizes), np.int64)
    at = 0
    while at < len(order):
        size = sizes[order[at]]
        last = min(int(np.searchsorted(sizes[order], size, "right")), at + max(1, GROUP_BYTES // int(size * 16)))
        group = order[at:last]
        found, counts[group] = _segment(text[ends[group][:, None] + np.arange(size)], vocabulary)
        ids.append(found)
        at = last
    pieces = np.concatenate(ids)
    first = np.zeros(len(sizes), np.int64)
    first[order] = np.cumsum(counts[order]) - counts[order]
    per_text = np.zeros(len(offsets) - 1, np.int64)
    per_text[filled] = np.add.reduceat(counts[word_of], np.searchsorted(starts, begins))
    return pieces[_spread(first[word_of], counts[word_of])], per_text


def decode_batch(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Texts of rows of piece ids: their bytes and row offsets."""
    size = np.diff(vocabulary.piece_ends)[ids]
    data = vocabulary.piece_bytes[_spread(vocabulary.piece_ends[ids], size)]
    ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
    keep = np.ones(len(data), bool)
    keep[ends[:-1][counts > 0]] = False  # the blank put before each text
    return data[keep], ends - np.concatenate([[0], np.cumsum(counts > 0)])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, text, token_ids`` of every row; a null or empty text has no
    ids. Other columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))  # plain arrays of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Vocabulary(**shared.value)
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
                ids, counts = encode_batch(data, offsets, pieces)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, len(counts)) for c in ("doc_id", "text")), lists], ["doc_id", "text", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, text string, token_ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, to ``doc_id, text,
    token_ids``; a null list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vars(vocabulary))  # plain arrays of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Vocabulary(**shared.value)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                lists = batch.column("token_ids")
                data, ends = decode_batch(lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy(), pieces)
                text = pa.Array.from_buffers(pa.string(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "text", "token_ids").mapInArrow(run, "doc_id long, text string, token_ids array<int>, decoded string")
