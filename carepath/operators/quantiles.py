"""Exact quantiles, medians and modes that scale with distinct values, not rows.

``percentile``/``median`` keep every distinct value of a group in one task's
memory.  Here the values are first counted per distinct value (a partial
aggregate that collapses repeated values map-side), and the wanted order
statistics are then located by narrowing value ranges: each round counts
values per equal-width sub-range of the current candidate range, keeps the
sub-range holding the wanted rank, and stops once a range holds few enough
distinct values to be read whole.  Only per-range counts (bounded by the
number of sub-ranges) ever reach the driver, and the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUB_RANGES = 1024
READ_WHOLE = 50_000


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(name, v) for every non-NULL value of the numeric columns, as double."""
    packed = F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in cols]
    )
    return (
        df.select(F.inline(packed))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    )


def value_counts_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(name, v, n): multiplicity of each distinct value of each column."""
    return _long_values(df, cols).groupBy("name", "v").agg(F.count(F.lit(1)).alias("n"))


def order_statistics(counts: DataFrame, wanted: dict[str, set[int]]) -> dict[tuple[str, int], float]:
    """Value at 0-based rank r of column name, for every (name, r) wanted.

    ``counts`` holds (name, v, n): the multiplicity n of each distinct double v.
    """
    spark = counts.sparkSession
    # Per target: current inclusive range [lo, hi] and rank offset inside it.
    stats = {
        r["name"]: r
        for r in counts.groupBy("name")
        .agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("d"))
        .collect()
    }
    targets = {}
    for name, ranks in wanted.items():
        if name not in stats:
            continue
        for r in ranks:
            targets[(name, r)] = [stats[name]["lo"], stats[name]["hi"], r, stats[name]["d"]]
    result: dict[tuple[str, int], float] = {}
    while targets:
        small = {k: t for k, t in targets.items() if t[0] == t[1] or t[3] <= READ_WHOLE}
        for k, t in small.items():
            if t[0] == t[1]:
                result[k] = t[0]
        small = {k: t for k, t in small.items() if k not in result}
        if small:
            # Read the few distinct values of each small range and walk the ranks.
            cond = None
            for (name, _), t in small.items():
                c = (F.col("name") == name) & F.col("v").between(t[0], t[1])
                cond = c if cond is None else cond | c
            rows = counts.where(cond).select("name", "v", "n").collect()
            by_name: dict[str, list] = {}
            for row in rows:
                by_name.setdefault(row["name"], []).append((row["v"], row["n"]))
            for (name, r), t in small.items():
                vals = sorted(x for x in by_name.get(name, []) if t[0] <= x[0] <= t[1])
                acc = 0
                for v, n in vals:
                    acc += n
                    if acc > t[2]:
                        result[(name, r)] = v
                        break
        for k in list(targets):
            if k in result:
                del targets[k]
        if not targets:
            break
        # Split every remaining range into equal-width sub-ranges and count them.
        tgt_rows = [
            (i, name, float(t[0]), float(t[1]))
            for i, ((name, _), t) in enumerate(targets.items())
        ]
        keys = list(targets.keys())
        tdf = spark.createDataFrame(
            tgt_rows,
            T.StructType(
                [
                    T.StructField("tid", T.IntegerType()),
                    T.StructField("tname", T.StringType()),
                    T.StructField("lo", T.DoubleType()),
                    T.StructField("hi", T.DoubleType()),
                ]
            ),
        )
        width = (F.col("hi") - F.col("lo")) / SUB_RANGES
        bucket = F.least(
            F.floor((F.col("v") - F.col("lo")) / width).cast("int"), F.lit(SUB_RANGES - 1)
        )
        sub = (
            counts.join(
                F.broadcast(tdf),
                (counts["name"] == tdf["tname"]) & counts["v"].between(tdf["lo"], tdf["hi"]),
            )
            .withColumn("b", bucket)
            .groupBy("tid", "b")
            .agg(
                F.sum("n").alias("n"),
                F.min("v").alias("lo"),
                F.max("v").alias("hi"),
                F.count(F.lit(1)).alias("d"),
            )
            .collect()
        )
        per_target: dict[int, list] = {}
        for row in sub:
            per_target.setdefault(row["tid"], []).append(row)
        for tid, key in enumerate(keys):
            t = targets[key]
            acc = 0
            for row in sorted(per_target.get(tid, []), key=lambda x: x["b"]):
                if acc + row["n"] > t[2]:
                    targets[key] = [row["lo"], row["hi"], t[2] - acc, row["d"]]
                    break
                acc += row["n"]
    return result


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float]
) -> dict[str, list[float | None]]:
    """Quantiles by linear interpolation between order statistics.

    For ``n`` non-NULL values, quantile ``p`` sits at position ``p * (n - 1)``
    from zero; a fractional position interpolates its two neighbours.  Returns
    ``{column: [value per prob]}``, NULL for a column without values.
    """
    cols = list(cols)
    if not cols:
        return {}
    counts = value_counts_long(df, cols).persist()
    try:
        totals = {
            r["name"]: r["total"]
            for r in counts.groupBy("name").agg(F.sum("n").alias("total")).collect()
        }
        wanted: dict[str, set[int]] = {}
        for c in cols:
            n = totals.get(c, 0)
            if not n:
                continue
            for p in probs:
                pos = p * (n - 1)
                wanted.setdefault(c, set()).update({math.floor(pos), math.ceil(pos)})
        stats = order_statistics(counts, wanted)
    finally:
        counts.unpersist()
    out: dict[str, list[float | None]] = {}
    for c in cols:
        n = totals.get(c, 0)
        vals: list[float | None] = []
        for p in probs:
            if not n:
                vals.append(None)
                continue
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = stats[(c, lo)], stats[(c, hi)]
            vals.append(a + (b - a) * (pos - lo))
        out[c] = vals
    return out


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median per column (mean of the middle two for an even count)."""
    return {c: v[0] for c, v in exact_quantiles(df, cols, [0.5]).items()}


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL text per column; the smallest in binary order wins a tie.

    Two aggregations: counts per (column, value), then per column the value
    with the highest count, both with map-side partial aggregation, so a hot
    value never lands whole in one task.
    """
    cols = list(cols)
    if not cols:
        return {}
    packed = F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("v")) for c in cols]
    )
    counted = (
        df.select(F.inline(packed))
        .where(F.col("v").isNotNull())
        .groupBy("name", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counted.groupBy("name").agg(
        F.min_by("v", F.struct((-F.col("n")).alias("neg_n"), F.col("v"))).alias("mode")
    )
    found = {r["name"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def impute_median(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict]:
    """Fill missing numbers (NULL or NaN) with the column's exact median; columns become double."""
    med = exact_medians(df, cols)
    out = df.withColumns(
        {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                       F.lit(med[c]).cast("double")) for c in cols}
    )
    return out, med


def impute_mode(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict]:
    """Fill NULLs of text columns with their most frequent value."""
    mode = modes(df, cols)
    out = df.withColumns({c: F.coalesce(F.col(c), F.lit(mode[c]).cast("string")) for c in cols})
    return out, mode


def standardize(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict]:
    """Z-score with the population deviation; a constant column becomes 0."""
    cols = list(cols)
    if not cols:
        return df, {}
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
    exprs = {}
    for c, (m, s) in stats.items():
        if s is None or s == 0:
            exprs[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
    return df.withColumns(exprs), stats
