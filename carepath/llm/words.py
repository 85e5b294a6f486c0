"""Words of a text as arrays of 64-bit hashes, computed without a Python loop over words.

A word is a run of bytes other than space and the control characters tab to
carriage return.  All functions take UTF-8 bytes and work on whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = re.compile(rb"[\x09-\x0d ]")
#: Bytes hashed at once; longer texts are hashed piece by piece, cut between words.
PIECE_BYTES = 1 << 20

_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, 1 << (n - 1).bit_length()), 1, np.uint64)
        steps[0, 1:] = _BASE
        steps[1, 1:] = pow(_BASE, -1, 2**64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_bounds(codes: np.ndarray, is_break: np.ndarray = _IS_BREAK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; ``is_break`` tells which bytes end a word."""
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = ~is_break[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of bytes; equal spans have equal hashes."""
    powers, inverse = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[codes] * powers[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def _hash_piece(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    return span_hashes(codes, *word_bounds(codes))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, in text order; equal words have equal hashes."""
    if len(data) <= PIECE_BYTES:
        return _hash_piece(data)
    pieces, at = [], 0
    while at < len(data):
        cut = WORD_BREAK.search(data, at + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        pieces.append(_hash_piece(data[at:end]))
        at = end
    return np.concatenate(pieces)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words; empty if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    total = words[:n].copy()
    for k in range(1, width):
        total *= np.uint64(_BASE)
        total += words[k : k + n]
    return mixed(total)


def chain_hashes(words: np.ndarray, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One hash per run of words from ``firsts`` up to ``stops``, of any length."""
    powers, inverse = _power_tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[: len(words)], out=sums[1:])
    return mixed((sums[stops] - sums[firsts]) * inverse[firsts])


def shingles(data: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word windows of the lower-cased text.

    A text with fewer words counts as one window; one without words has none.
    ``bytes.lower`` changes only A to Z.
    """
    words = word_hashes(data.lower())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def column_bytes(column: pa.Array) -> list[bytes]:
    """The values of a string or binary column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def text_hashes(texts: list[bytes]) -> pa.Array:
    """One hash per whole text, the one that Spark's ``xxhash64`` gives."""
    return pa.array(np.array([xxhash.xxh64_intdigest(text, 42) for text in texts], np.uint64).view(np.int64))


def rows_of(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose doc_id and text are among ``chosen`` (doc_id, text_hash), with both as columns __id and __text.

    Rows that share a doc_id, or have none, are told apart by their texts.  A null text counts as empty.
    """
    def key(doc_id: Column) -> Column:
        return F.coalesce(doc_id.cast("long"), F.lit(-(2**63)))

    keys = chosen.select(key(F.col("doc_id")).alias("__id"), F.col("text_hash").alias("__text")).distinct()
    named = documents.withColumns({"__id": key(F.col("doc_id")), "__text": F.xxhash64(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))})
    return named.join(keys, ["__id", "__text"], "left_semi").select(*documents.columns, "__id", "__text")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split a stream that is sorted by ``keys`` into one table per key.

    Only the current group is held, also where it spans several batches.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            values = c.to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        first = tuple(c[0].as_py() for c in columns)
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            if start and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        last = tuple(c[-1].as_py() for c in columns)
    if held:
        yield pa.Table.from_batches(held)
