"""Collocations per language: phrases whose words stand together more often than apart.

Frequent phrases are found by dynamic itemset counting.  The corpus is dealt
into shards that are scanned in a cycle.  All words are counted from the start.
A longer phrase joins the count in the middle of a cycle, at the next shard
after both of its parts (all words but the last, all but the first) have reached
the threshold, and leaves it once it has seen every shard.  So lengths
interleave, and phrases with a rare part are never counted.

Phrases are counted by hash.  Equal hashes can only raise a count, so no
frequent phrase is missed; one last scan counts what is left by its text.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.words import chain_hashes, column_bytes, mixed, span_hashes, word_bounds
from carepath.sources.tables import read_table, run_dir, written

#: Words of the longest phrase.
LONGEST = 5
#: Shards in a cycle.
SHARDS = 4
#: Text handled at once; longer texts are cut between pieces.
SLICE_BYTES = 1 << 20
#: Bytes of word codes counted at once.
COUNTED_BYTES = 4 << 20
#: Bits of the filter that holds all frequent phrases: 8 MB, however large the corpus.
#: The fuller it is, the more rare phrases are counted in vain.
FILTER_BITS = 26

PIECE_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[list(b" \t")] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def gathered(rows: Iterable[tuple[str, bytes]], most: int) -> Iterator[tuple[str, list[bytes]]]:
    """Parts grouped by language; whenever ``most`` bytes are held, the language that holds most is given out."""
    held, sizes, total = defaultdict(list), defaultdict(int), 0
    for lang, part in rows:
        held[lang].append(part)
        sizes[lang] += len(part)
        total += len(part)
        if total >= most:
            longest = max(sizes, key=sizes.get)
            total -= sizes.pop(longest)
            yield longest, held.pop(longest)
    yield from held.items()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(lang, lower-cased text) in slices of bounded size that never cut a piece."""
    rows = (row for batch in batches for row in zip(batch.column("lang").to_pylist(), column_bytes(batch.column("text"))))
    for lang, texts in gathered(rows, SLICE_BYTES):
        data, at = b"\n".join(texts).lower(), 0
        while at < len(data):
            found = PIECE_BREAK.search(data, at + SLICE_BYTES)
            end = found.end() if found else len(data)
            yield lang, data[at:end]
            at = end


def coded_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words, and their 32-bit codes with a 0 between pieces."""
    bytes_ = np.frombuffer(data, np.uint8)
    starts, ends = word_bounds(bytes_, _ENDS_WORD)
    hashes = span_hashes(bytes_, starts, ends)
    piece = np.cumsum(_ENDS_PIECE[bytes_], dtype=np.int32)[starts]
    codes = np.maximum(hashes >> np.uint64(32), np.uint64(1)).astype(np.uint32)
    return starts, ends, hashes, np.insert(codes, np.flatnonzero(np.diff(piece)) + 1, 0)


def _contains(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    if bits is None:
        return np.zeros(len(hashes), bool)
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrases(codes: np.ndarray, lang: str, now: np.ndarray | None, before: np.ndarray | None = None) -> Iterator[tuple]:
    """(size, positions, hashes, active before) of the phrases whose parts are both in filter ``now``.

    "Active before" tells that the parts were in filter ``before`` too.  Words have no parts and are always given.
    """
    seed = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
    words = mixed(codes.astype(np.uint64) ^ seed)
    at = np.flatnonzero(codes)
    total, active_before = words[at], np.full(len(at), before is not None)
    for size in range(1, LONGEST + 1):
        hashes = mixed(total)
        yield size, at, hashes, active_before
        known, known_before = _contains(now, hashes), _contains(before, hashes)
        pairs = np.flatnonzero(known[:-1] & known[1:] & (at[1:] == at[:-1] + 1))
        # A part that was in ``before`` by a chance match of hashes alone was not counted yet, nor was a phrase around it.
        known_before &= active_before
        active_before = known_before[pairs] & known_before[pairs + 1]
        at = at[pairs]
        total = total[pairs] * _BASE + words[at + size]


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, (lang, data) in enumerate(slices(batches)):
        codes = coded_words(data)[3].astype("<u4").tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([number % SHARDS], pa.int32()), pa.array([lang]), pa.array([codes], pa.binary())], names=["shard", "lang", "codes"]
        )


def _counted(filters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = filters.value
        rows = ((lang, codes.as_py()) for batch in batches for lang, codes in zip(batch.column("lang").to_pylist(), batch.column("codes")))
        for lang, parts in gathered(rows, COUNTED_BYTES):
            for size, _, hashes, done in phrases(np.frombuffer(b"\0\0\0\0".join(parts), "<u4"), lang, now, before):
                found, n = np.unique(hashes[~done], return_counts=True)
                size_and_left = (pa.array(np.full(len(found), x, np.int32)) for x in (size, SHARDS - 1))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *size_and_left, pa.array(n)], names=["hash", "size", "left", "n"])

    return run


def _filter_words(counts: DataFrame, threshold: int) -> DataFrame:
    """The filter's 64-bit words with frequent phrases in them; ``leads`` leaves out phrases that cannot grow."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    return (counts.where(F.col("n") >= threshold).withColumn("place", place)
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.bit_or(bit).alias("bits"), F.bit_or(F.when(F.col("size") < LONGEST, bit)).alias("leads")))


def frequent_filter(coded: str, spark: SparkSession, threshold: int) -> np.ndarray:
    """Count phrases over cycles of the shards below folder ``coded``: a filter that contains every frequent phrase."""
    current = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    leading = current.copy()  # the bits of phrases that can grow
    seen: list[np.ndarray] = []  # the filter before each step
    step, last_start, pending = 0, 0, None
    while step < last_start + SHARDS:  # until the phrases that started last have seen every shard
        seen.append(current)
        before = seen[step - SHARDS] if step >= SHARDS else None
        filters = spark.sparkContext.broadcast((current.view(np.uint8), None if before is None else before.view(np.uint8)))
        shard = spark.read.schema("lang string, codes binary").parquet(f"{coded}/shard={step % SHARDS}")
        # ``left``: shards that a phrase has yet to see.
        counts = shard.mapInArrow(_counted(filters), "hash long, size int, left int, n long")
        if pending is not None:
            counts = counts.unionByName(pending)
        counts = written(counts.groupBy("hash", "size").agg(F.min("left").alias("left"), F.sum("n").alias("n")), "phrase-counts")
        found = _filter_words(counts, threshold).toArrow()
        filters.destroy()
        word, bits, leads = (found.column(c).fill_null(0).to_numpy() for c in ("word", "bits", "leads"))
        if (leads & ~leading[word]).any():
            last_start = step + 1
        leading[word] |= leads
        current = current.copy()
        current[word] |= bits
        # Frequent phrases are in the filter now; others stay until they have seen every shard.
        pending = counts.where((F.col("n") < threshold) & (F.col("left") > 0)).withColumn("left", F.col("left") - 1)
        step += 1
        if step > SHARDS:
            seen[step - SHARDS - 1] = None
    return current.view(np.uint8)


def _named(bits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in slices(batches):
            starts, ends, words, codes = coded_words(data)
            number = np.cumsum(codes != 0) - 1
            texts, sizes, counts = [None], [0], [len(words)]
            for size, at, hashes, _ in phrases(codes, lang, bits.value):
                first = number[at[_contains(bits.value, hashes)]]
                _, one, n = np.unique(chain_hashes(words, first, first + size), return_index=True, return_counts=True)
                texts += [b" ".join(data[a:b].split()) for a, b in zip(starts[first[one]].tolist(), ends[first[one] + size - 1].tolist())]
                sizes += [size] * len(n)
                counts += n.tolist()
            columns = [pa.array([lang] * len(texts)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n"])

    return run


def phrase_counts(documents: DataFrame, threshold: int) -> DataFrame:
    """(lang, phrase, size, n) of every phrase of 1 to 5 words that occurs ``threshold`` times; size 0 counts all words."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    coded = run_dir(spark, "coded-words")
    for shard in range(SHARDS):  # a small corpus may leave shards empty
        spark.createDataFrame([], "lang string, codes binary").write.parquet(f"{coded}/shard={shard}")
    texts.mapInArrow(_coded, "shard int, lang string, codes binary").write.mode("append").partitionBy("shard").parquet(coded)
    bits = spark.sparkContext.broadcast(frequent_filter(coded, spark, threshold))
    counts = texts.mapInArrow(_named(bits), "lang string, phrase string, size int, n long")
    counts = counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return written(counts.where((F.col("size") == 0) | (F.col("n") >= threshold)), "phrases")


def scored(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of :func:`phrase_counts` that no longer phrase makes needless."""
    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    totals = counts.where("size = 0").select("lang", "n")
    parts = counts.where("size > 0")
    firsts = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": part(F.lit(1), F.col("k")), "rest": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    wide = lambda c: f"cast({c} as decimal(19, 0))"  # products have up to 38 digits
    score = F.expr(f"({wide('1000 * a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    weakest = (cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(totals, "lang")
               .groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a", "n")).alias("cut")))
    inner = (candidates.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
             .select("lang", "a", "words", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("at"))
             .select("lang", part(F.col("at"), F.col("k")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (weakest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") < F.col("cut.a"), F.lit(True)))
            .select("lang", "phrase", *[f"cut.{c}" for c in ("a", "l", "r", "n", "score")]))


def collocations(documents: DataFrame, threshold: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best collocations of each language.

    Texts are lower-cased (A to Z) and split into pieces at ``.,;:!?`` and line
    ends, and pieces into words at spaces and tabs.  A candidate is a phrase of
    2 to 5 words within pieces that occurs ``threshold`` times or more.  Its
    score compares how often it occurs (a) with how often its two parts would
    meet by chance (l and r occurrences among n words): floor(1000 a n / (l r)) for
    the cut that gives the lowest score, the first of equal ones.  A candidate
    inside a longer one that occurs as often is left out.

    A null language counts as ``und``, a null text as empty; repeated rows count
    each time, other columns are ignored, and no documents give no rows.

    Returns lang, rank (from 1), phrase, a, l, r, n and score, by falling score,
    then a, then phrase.
    """
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(phrase_counts(documents, threshold)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in the whole document table."""
    return collocations(read_table(spark, data_dir, "documents"))
