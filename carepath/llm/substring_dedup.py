"""Remove passages that repeat across documents, found by content-defined chunks.

A rolling gear hash over the last 16 bytes decides after which words a text is
cut: where the hash is the smallest of some ``WINDOW`` words in a row.  The cuts
depend on nearby text alone, so a passage is cut alike wherever it stands and
whatever was inserted before it, and no chunk is longer than ``WINDOW`` words.
Chunks are compared by digest.  A repeated chunk then grows word by word to the
true edges of the passage, by short codes of the words around the place where
the chunk occurred first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.words import PIECE_BYTES, chain_hashes, column_bytes, span_hashes, word_bounds
from carepath.sources.tables import read_table, written

#: The most words in a chunk; the average is half of it.
WINDOW = 15
#: Words on each side of a chunk whose codes are kept.
AROUND = 18
#: So many words in a row must be those of one earlier place; short chunks alone occur everywhere.
MATCH_WORDS = 20
#: A repeated passage goes if it has so many words; shorter ones are common phrases and lines.
RUN_WORDS = 30

_GEAR = np.random.default_rng(23).integers(0, 2**16, 256, dtype=np.uint16)


def text_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and last byte + 1 of every word.

    Chinese and Japanese characters (U+3000 to U+9FFF) are words of their own,
    as these scripts put no white space between words.
    """
    starts, ends = word_bounds(codes)
    wide = np.flatnonzero((codes >= 0xE3) & (codes <= 0xE9))
    if not len(wide):
        return starts, ends
    cuts = np.unique(np.concatenate([wide, np.minimum(wide + 3, len(codes))]))
    # A cut between two words, or at the edge of one, divides nothing.
    word = np.searchsorted(starts, cuts, "right") - 1
    cuts = cuts[(cuts > starts[word]) & (cuts < ends[word])]
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


def _hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word; long texts are hashed piece by piece."""
    pieces, at = [], 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + PIECE_BYTES, "right")))
        pieces.append(span_hashes(codes[first : ends[stop - 1]], starts[at:stop] - first, ends[at:stop] - first))
        at = stop
    return np.concatenate(pieces)


def _extreme(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``WINDOW`` values in a row."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


class Chunks:
    """The words of a text (``starts`` and ``ends`` in bytes), and its chunks: words ``firsts`` up to ``stops``, and ``digests``.

    White space does not count in a digest.
    """

    def __init__(self, text: bytes):
        codes = np.frombuffer(text, np.uint8)
        self.starts, self.ends = text_words(codes)
        n = len(self.starts)
        if not n:
            self.firsts = self.stops = self.starts
            self.digests, self.codes = np.zeros(0, np.int64), np.zeros(2 * AROUND, np.uint8)
            return
        rolling = _GEAR[codes]
        for k in (1, 2, 4, 8):
            shifted = rolling[:-k] << np.uint16(k)
            rolling = rolling.copy()
            rolling[k:] += shifted
        last = np.zeros(n, bool)
        if n >= WINDOW:
            at_words = rolling[self.ends - 1]
            smallest = np.pad(_extreme(at_words, np.minimum), WINDOW - 1)
            last = _extreme(smallest, np.maximum) == at_words
        last[-1] = True
        hashes = _hashes(codes, self.starts, self.ends)
        self.stops = np.flatnonzero(last) + 1
        self.firsts = np.concatenate([[0], self.stops[:-1]])
        self.digests = chain_hashes(hashes, self.firsts, self.stops).view(np.int64)
        #: One code of 1 to 255 per word, and 0 beyond the text.
        self.codes = np.pad((hashes % np.uint64(255) + np.uint64(1)).astype(np.uint8), AROUND)

    def around(self) -> np.ndarray:
        """For each chunk, the codes of the words before it and of those after it."""
        side = np.arange(AROUND)
        return np.hstack([self.codes[self.firsts[:, None] + side], self.codes[self.stops[:, None] + AROUND + side]])


def _listed(with_around: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_bytes(batch.column("text"))
            for at in range(0, len(texts), 500):
                found = [Chunks(text) for text in texts[at : at + 500]]
                sizes = [len(x.digests) for x in found]
                which = pa.array(np.repeat(np.arange(at, at + len(sizes)), sizes))
                places = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
                columns = {"digest": pa.array(np.concatenate([x.digests for x in found])), "doc_id": batch.column("doc_id").take(which), "chunk": pa.array(places)}
                if with_around:
                    codes = np.concatenate([x.around() for x in found])
                    offsets = np.arange(len(codes) + 1, dtype=np.int32) * (2 * AROUND)
                    columns["around"] = pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])
                yield pa.RecordBatch.from_pydict(columns)

    return listed


def _equal_words(same: np.ndarray) -> np.ndarray:
    """How many values of each row are true before the first that is not."""
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def _gone(text: Chunks, found: list[dict]) -> np.ndarray:
    """Which words belong to repeated passages; the first value is for the place before the text.

    ``found`` holds the repeated chunks, each with the words around the place where it occurred first.
    """
    n = len(text.starts)
    gone = np.zeros(n + 2, np.int8)
    known = [x for x in found if x["chunk"] < len(text.digests) and text.digests[x["chunk"]] == x["digest"]]
    if not known:
        return gone
    at = np.array([x["chunk"] for x in known])
    same = np.frombuffer(b"".join(x["around"] for x in known), np.uint8).reshape(len(at), -1) == text.around()[at]
    # What occurs first in this very text stays.
    own = np.array([x["own"] if x["own"] < x["chunk"] else -1 for x in known])
    lowest = np.where(own < 0, 0, text.stops[own])
    starts = np.maximum(text.firsts[at] - _equal_words(same[:, AROUND - 1 :: -1]), lowest)
    ends = np.minimum(text.stops[at] + _equal_words(same[:, AROUND:]), n)
    long = ends - starts >= MATCH_WORDS
    covers = np.bincount(starts[long], minlength=n + 1) - np.bincount(ends[long], minlength=n + 1)
    gone[1:] = np.cumsum(covers) > 0
    edges = np.flatnonzero(np.diff(gone))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start < RUN_WORDS:
            gone[start + 1 : end + 1] = 0
    return gone


def _without(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, repeated):
        if found is None or text is None:
            rows.append((text, 0, 0))
            continue
        data = text.encode()
        words = Chunks(data)
        gone = _gone(words, found)
        edges = np.flatnonzero(np.diff(gone))
        kept, at = [], 0
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            kept.append(data[at : words.starts[start]])
            at = words.starts[end] if end < len(words.starts) else len(data)
        rows.append((b"".join([*kept, data[at:]]).decode() if kept else text, int(gone.sum()), len(kept)))
    return pd.DataFrame(rows, columns=["text", "removed_words", "removed_passages"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` whose repeated passages stay only where they occur first, by doc_id and place.

    Passages of ``RUN_WORDS`` words or more that occur earlier, in another
    document or the same, are removed whole; shorter ones stay.  All rows and columns
    stay; text is changed and removed_words and removed_passages are added (or
    replaced).  A null text stays null, an empty one empty, and a text that only
    repeats others becomes empty.  Rows that share a doc_id count as one
    document, so none of them loses what it shares with the others; rows
    without doc_id count as the first document.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    place = "digest long, doc_id long, chunk int"
    first = F.min(F.struct("doc_id", "chunk", "around")).alias("first")
    repeated = texts.mapInArrow(_listed(True), f"{place}, around binary").groupBy("digest").agg(first, F.count("*").alias("times"))
    # Written before the join, so that Spark can split a chunk that very many documents have.
    repeated = written(repeated.where("times > 1").select("digest", "first"), "repeated-chunks")
    later = texts.mapInArrow(_listed(False), place).join(repeated, "digest")
    later = later.where("doc_id != first.doc_id or chunk != first.chunk")
    own = F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("first.chunk")).otherwise(-1).alias("own")
    lists = later.groupBy(F.col("doc_id").alias("__document")).agg(F.collect_set(F.struct("chunk", "digest", own, "first.around")).alias("__repeated"))
    joined = documents.join(lists, F.coalesce(documents["doc_id"].cast("long"), F.lit(-(2**63))) == F.col("__document"), "left")
    without = F.pandas_udf(_without, "text string, removed_words long, removed_passages int")
    found = joined.withColumn("__found", without(F.col("text").cast("string"), "__repeated"))
    return found.withColumns(
        {name: F.col("__found")[name] for name in ("text", "removed_words", "removed_passages")}
    ).drop("__document", "__repeated", "__found")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table without repeated passages: doc_id, text, removed_words, removed_passages."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(documents)
