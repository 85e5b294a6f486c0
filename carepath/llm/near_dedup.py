"""Near-duplicate documents through an inverted join of MinHash signature coordinates.

A signature has ``COORDINATES`` values; two documents of similarity s agree in
each with probability s.  Documents are posted under their (coordinate, value)
pairs.  Two documents that agree in ``MATCHES`` or more coordinates must meet
under one of the rarest ``COORDINATES - MATCHES + 1`` pairs of either, so only
that prefix is posted, and a document that shares fewer than ``MATCHES`` pairs
with anyone is skipped.  Where documents meet, their coincidences are counted.
Groups connected by ``MATCHES`` coincidences are then compared on their full
shingle sets, which decides every link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.components import connected_components, star_links
from carepath.llm.words import column_bytes, rows_of, shingles, sorted_groups, text_hashes
from carepath.sources.tables import cut_lineage, read_table

COORDINATES = 32
#: At similarity 0.8 a pair agrees in fewer coordinates about once in 100,000 times.
MATCHES = 15
#: Documents compared at once under one pair, and shingles held at once for the full comparison.
MEETING_DOCUMENTS = 4096
FAMILY_SHINGLES = 1_000_000

_FACTORS = np.random.default_rng(11).integers(1, 2**63, (COORDINATES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest 32-bit value of the set under each of the signature's hash functions."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(values), 8192):
        np.minimum(least, (_FACTORS * values[at : at + 8192]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            texts = column_bytes(batch.column("text"))
            for text in texts:
                found = shingles(text, width)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                signatures.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int32())), text_hashes(texts)],
                names=["doc_id", "n_shingles", "digest", "signature", "text_hash"],
            )

    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents under one pair that agree in enough coordinates."""
    for group in sorted_groups(batches, ["pair", "low", "high"]):
        if group.num_rows < 2:
            continue
        ids = group.column("id").to_numpy()
        signatures = np.stack(group.column("signature").to_numpy())
        yield from _links(ids, star_links(len(ids), lambda i, rest: (signatures[rest] == signatures[i]).sum(axis=1) >= MATCHES))


def _links(ids: np.ndarray, stars) -> Iterator[pa.RecordBatch]:
    for root, found in stars:
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), ids[root])), pa.array(ids[found])], names=["a", "b"])


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["family", "low", "high"]):
            if group.num_rows < 2:
                continue
            sets = [shingles(text, width) for text in column_bytes(group.column("text").combine_chunks())]
            sizes = np.array([len(x) for x in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            marked = np.zeros(len(known), bool)

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                own = codes[starts[i] : starts[i] + sizes[i]]
                marked[own] = True
                if len(rest) < 8:
                    common = np.array([np.count_nonzero(marked[codes[starts[j] : starts[j] + sizes[j]]]) for j in rest])
                else:
                    common = np.add.reduceat(marked[codes], starts, dtype=np.int64)[rest]
                marked[own] = False
                return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

            yield from _links(group.column("id").to_numpy(), star_links(len(sets), linked))

    return run


def _in_parts(df: DataFrame, key: str, parts) -> DataFrame:
    """Deal each large group to tasks that hold two of its parts, so that all of its pairs still meet."""
    own, other = F.pmod(F.xxhash64("id"), F.col("parts")), F.col("other")
    dealt = df.withColumn("parts", parts.cast("long")).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.where((F.col("parts") == 1) | (F.col("own") != other))
    dealt = dealt.withColumns({"low": F.least("own", other), "high": F.greatest("own", other)}).drop("parts", "own", "other")
    return dealt.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "id")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of every document.

    A document's set holds its distinct ``width``-word shingles, lower-cased.
    Two documents link if ``100 * |common| >= percent * |union|``; ``percent``
    may not be below 80, for which the signature is laid out.

    Returns one row per row of ``documents``: doc_id, n_shingles, component_id
    (the smallest doc_id reachable over links), kept (doc_id equals
    component_id) and text_hash, which tells rows with one doc_id apart.  A null or empty text has no shingles and stands alone.  A
    row without doc_id takes part through copies of its text alone.  Other columns
    are ignored, and repeated rows give repeated results.
    """
    if percent < 80:
        raise ValueError("signatures are laid out for similarities of 80 percent and more")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = cut_lineage(
        texts.mapInArrow(_signed(width), "doc_id long, n_shingles long, digest binary, signature array<int>, text_hash long")
    )
    sets = (
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size"))
        .where("id is not null")
    )
    posted = sets.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", (F.col("at") * F.lit(2**32) + F.col("value")).alias("pair")
    )
    shared = posted.groupBy("pair").agg(F.count("*").alias("documents")).where("documents > 1")
    ranked = (
        posted.join(shared, "pair")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("documents", "pair"))).alias("pairs"))
        .where(F.size("pairs") >= MATCHES)
    )
    prefix = ranked.select("id", F.inline(F.slice("pairs", 1, F.size("pairs") - (MATCHES - 1))))
    meetings = _in_parts(
        prefix.join(sets.select("id", "signature"), "id"), "pair", F.ceil(F.col("documents") / MEETING_DOCUMENTS)
    )
    families = connected_components(meetings.mapInArrow(_meetings, "a long, b long"))
    families = families.join(sets.select("id", "size", "digest"), "id")
    totals = families.groupBy("root").agg(F.sum("size").alias("total"))
    members = families.join(totals, "root").select("id", "digest", F.col("root").alias("family"), "total")
    holders = members.join(texts, F.col("doc_id") == F.col("id")).select("id", "family", "total", "text")
    linked = _in_parts(holders, "family", F.ceil(F.col("total") / FAMILY_SHINGLES)).mapInArrow(
        _confirmed(width, percent), "a long, b long"
    )
    groups = (
        sets.select("digest", "id")
        .join(connected_components(linked), "id", "left")
        .select("digest", F.coalesce("root", "id").alias("component"))
    )
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table over four-word shingles at similarity 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` that stand for their group: one document of each group stays.

    Of rows that repeat both doc_id and text, one stays.
    """
    kept = near_duplicates(documents, width, percent).where("kept")
    return rows_of(documents, kept).dropDuplicates(["__id", "__text"]).select(*documents.columns)
