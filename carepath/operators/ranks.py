"""Exact rank cuts within groups without a per-group sorted window.

Stratified splits and folds need "the k rows with the smallest hash in each
class".  A ``row_number`` over ``Window.partitionBy(class)`` would sort each
class in a single task, and a class can hold most of the rows.  Instead the
hash value at each cut rank is found with ``order_statistics`` (range
narrowing over value counts), and rows are compared with that threshold.
Rows that share the threshold value (hash collisions) are few; they are read
and ordered by a tie-break key so the cut stays exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.operators.quantiles import order_statistics


def unit_hash(key: str | Column, seed: int) -> Column:
    """A repeatable pseudo-random double in [0, 1) from a key and a seed."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(k.cast("string"), F.lit(seed))
    return (F.abs(h % F.lit(1 << 52)).cast("double")) / float(1 << 52)


def rank_cuts(
    df: DataFrame,
    group: str,
    value: str,
    tiebreak: str,
    cuts: Mapping[str, Sequence[int]],
) -> Column:
    """Column counting, per row, the cuts of its group it lies beyond.

    For group g with cuts [c1 < c2 < ...], a row whose rank (by value, then
    tiebreak, from 0) is r gets the number of cuts c with r >= c.  With cuts
    [floor(0.2 n)] this is 1 for train and 0 for test; with fold boundaries it
    is a fold index.
    """
    counts = (
        df.select(F.col(group).cast("string").alias("name"), F.col(value).alias("v"))
        .groupBy("name", "v")
        .agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )
    wanted = {g: {c - 1 for c in cs if c > 0} for g, cs in cuts.items()}
    stats = order_statistics(counts, wanted)
    counts.unpersist()
    expr = F.lit(0)
    gcol = F.col(group).cast("string")
    for g, cs in cuts.items():
        for c in cs:
            if c <= 0:
                expr = expr + F.when(gcol == g, F.lit(1)).otherwise(F.lit(0))
                continue
            thr = stats.get((g, c - 1))
            if thr is None:
                continue
            # Rows strictly below the threshold value are inside the cut; rows at
            # it are inside up to the remaining count, by tie-break order.
            below = (
                df.where((gcol == g) & (F.col(value) < thr)).count()
            )
            ties = [
                r[0]
                for r in df.where((gcol == g) & (F.col(value) == thr))
                .select(tiebreak)
                .orderBy(tiebreak)
                .limit(c - below)
                .collect()
            ]
            inside = (F.col(value) < thr) | ((F.col(value) == thr) & F.col(tiebreak).isin(ties))
            expr = expr + F.when((gcol == g) & ~inside, F.lit(1)).otherwise(F.lit(0))
    return expr
