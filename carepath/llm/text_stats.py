"""Counts over whole texts from which quality is judged, and the labelled rows to learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.words import WORD_BREAK, column_bytes, text_hashes, window_hashes, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_distinct_words")
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_BREAKS = [code for code in range(128) if WORD_BREAK.match(bytes([code]))]


def _repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = window_hashes(words, 3)
    if not len(windows):
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    again = times[which] > 1
    for k in range(3):
        inside[k : k + len(again)] |= again
    return int(inside.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    if not text:
        return (0,) * len(COUNTS)
    words = word_hashes(text)
    bytes_seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    code_points = len(text) - bytes_seen[0x80:0xC0].sum()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        int(code_points - bytes_seen[_BREAKS].sum()),
        int(bytes_seen[SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        int(bytes_seen[65:91].sum()),
        len(np.unique(words)),
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = column_bytes(batch.column("text"))
        rows = [count_text(text) for text in texts]
        columns = zip(*rows) if rows else [[]] * len(COUNTS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), text_hashes(texts)], names=["doc_id", *COUNTS, "text_hash"]
        )


def text_counts(documents: DataFrame) -> DataFrame:
    """doc_id, the ``COUNTS`` of every row's whole text and its text_hash; a null text has none of anything.

    Words are runs of characters other than space and tab to carriage return.
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_counted, "doc_id long, " + ", ".join(f"{c} long" for c in (*COUNTS, "text_hash")))


def held_out(doc_id) -> F.Column:
    """A fixed quarter of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_rows(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """``counts`` with the quality label of every document that has one.

    Held-out documents, null labels and labels of unknown documents are left
    out; of several labels of one document the lowest counts.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    known = known.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return counts.join(known, "doc_id")


def labelled_sample(counts: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` of the :func:`labelled_rows`, chosen by a hash of doc_id."""
    return labelled_rows(counts, labels).orderBy(F.xxhash64("doc_id"), *COUNTS).limit(rows)
