"""Exact search for the highest inner products, pruned by segment statistics.

A vector is cut into segments.  From the mean and deviation of each segment
follows the least distance that two vectors can have, and so the highest inner
product.  Few long segments rule out most candidates, shorter ones most of the
rest, and only survivors are computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.sources.tables import cut_lineage, read_table

#: Segments per vector, coarse to fine.
RESOLUTIONS = (4, 16)
#: Queries and candidates that meet in one task.
BLOCK_QUERIES = 2048
BLOCK_CANDIDATES = 32_768


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations per segment; their inner product bounds that of the vectors from above."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    sums = [p.mean(axis=1) * math.sqrt(p.shape[1]) if p.shape[1] else np.zeros(len(p)) for p in parts]
    spreads = [np.sqrt(np.maximum((p * p).sum(axis=1) - s * s, 0)) for p, s in zip(parts, sums)]
    return np.stack([*sums, *spreads], axis=1)


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, ids, scores) of the k highest inner products, ties to smaller ids; never the query's own id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    coarse, fine = ((segment_statistics(queries, n), segment_statistics(vectors, n)) for n in RESOLUTIONS)
    longest = np.sqrt((vectors * vectors).sum(axis=1)).max(initial=0)
    for at in range(0, len(queries), 64):
        bounds = coarse[0][at : at + 64] @ coarse[1].T
        for row, bound in enumerate(bounds, at):
            query = queries[row]
            slack = 1e-9 * (1 + longest * math.sqrt(query @ query))  # of rounding in the bounds
            bound[ids == query_ids[row]] = -np.inf
            likely = np.argpartition(-bound, 4 * k)[: 4 * k] if len(bound) > 4 * k else np.arange(len(bound))
            likely = likely[bound[likely] > -np.inf]
            scores = np.sort(vectors[likely] @ query)
            least = scores[-k] - slack if len(scores) >= k else -np.finfo(float).max
            left = np.flatnonzero(bound >= least)
            left = left[fine[1][left] @ fine[0][row] >= least]
            scores = vectors[left] @ query
            best = np.argsort(-scores, kind="stable")[:k]
            yield query_ids[row], ids[left[best]], scores[best]


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(float)


def _searched(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows = [(q, i, s) for q, ids, scores in (
            best_products(_matrix(queries), queries.column("id").to_numpy(), _matrix(candidates), candidates.column("id").to_numpy(), k)
            if queries.num_rows and candidates.num_rows else ()
        ) for i, s in zip(ids.tolist(), scores.tolist())]
        columns = list(zip(*rows)) or [[]] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2]).cast(pa.int64())})

    return run


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest integer inner products of every query row with all other rows.

    ``vectors`` has vec_id and embedding; a component x counts as
    ``floor(256 * x)``.  Rows without vec_id, and vectors that are null, empty or
    hold null or non-finite components, take no part.  Vectors of different
    length are not compared.  A vec_id that repeats is one query, and each of
    its rows is a candidate for the others.  Components are exact up to
    2**20; other columns are ignored.

    Returns query_id, rank (from 1), vec_id and score, ties to smaller vec_id.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    whole = cut_lineage(usable.select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long")).alias("vector"),
        F.size("embedding").alias("length"), is_query.alias("asked"),
    ))
    queries = whole.where("asked").dropDuplicates(["id"])
    sizes = whole.agg(F.count("*"), F.count_if("asked")).first()
    slices, blocks = (F.lit(max(1, math.ceil(n / most))) for n, most in zip(sizes, (BLOCK_CANDIDATES, BLOCK_QUERIES)))
    own = lambda parts: F.pmod(F.xxhash64("id"), parts)
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))
    cell = ["length", "block", "slice"]
    asked = queries.select("id", "vector", "length", own(blocks).alias("block"), every(slices).alias("slice"))
    offered = whole.select("id", "vector", "length", own(slices).alias("slice"), every(blocks).alias("block"))
    found = asked.groupBy(*cell).cogroup(offered.groupBy(*cell)).applyInArrow(_searched(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among the whole embedding table."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
