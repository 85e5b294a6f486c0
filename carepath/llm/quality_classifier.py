"""Document quality scores learned from preference pairs (Bradley-Terry).

Of two documents the better one is preferred with probability
``sigmoid(score_a - score_b)``.  The score is linear in text measures, so its
weights come from a logistic regression without intercept on the differences
of pairs.  A quantile of the scores separates good from bad.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.text_stats import held_out, labelled_rows, text_counts
from carepath.operators.quantiles import exact_quantiles
from carepath.sources.tables import cut_lineage, read_table

#: Leading bits of a hash that name a range of labelled documents.
RANGE_BITS = 12
#: Score from which a document counts as good.
GOOD = 0.7


def measures() -> list[Column]:
    """Bounded measures of a text; all are 0 without words."""
    share = lambda part, whole: F.least(F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)), F.lit(1.0))
    return [
        F.log1p("n_words") / 10,
        F.least(F.coalesce(F.try_divide("word_chars", "n_words"), F.lit(0.0)) / 10, F.lit(2.0)),
        share("n_capitals", "word_chars"),
        share("n_symbols", "n_words"),
        share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
        share("n_distinct_words", "n_words"),
    ]


def numbered_by_quality(labelled: DataFrame) -> DataFrame:
    """``labelled`` with a gapless number ``no`` from 0 within each quality, in the order of a hash of doc_id.

    Rows are numbered within ranges of the hash; only the sizes of the ranges are summed in one place.
    """
    ranged = labelled.withColumn("range", F.shiftright(F.xxhash64("doc_id"), 64 - RANGE_BITS))
    before = Window.partitionBy("quality").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("quality", "range").count().select("quality", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("quality", "range").orderBy(F.xxhash64("doc_id"), "doc_id")
    return (ranged.withColumn("place", F.row_number().over(inside) - 1).join(F.broadcast(starts), ["quality", "range"])
            .withColumn("no", F.col("start") + F.col("place")).drop("range", "place", "start"))


def preference_pairs(labelled: DataFrame) -> DataFrame:
    """(label, features): feature differences of a good and a bad document, every other pair turned round.

    Every document of the larger class meets one of the smaller, so there are
    no more pairs than documents.
    """
    numbered = numbered_by_quality(labelled)
    sizes = numbered.groupBy().pivot("quality", [0, 1]).count().select(F.col("0").alias("bad_rows"), F.col("1").alias("good_rows"))
    sides = numbered.crossJoin(F.broadcast(sizes)).withColumn("turn", F.col("no") % F.least("bad_rows", "good_rows"))
    good = sides.where("quality = 1").select("turn", F.col("no").alias("good_no"), F.col("x").alias("good"))
    bad = sides.where("quality = 0").select("turn", F.col("no").alias("bad_no"), F.col("x").alias("bad"))
    few_bad = F.col("bad_no") == F.col("turn")
    few_good = F.col("good_no") == F.col("turn")
    turned = (F.col("good_no") + F.col("bad_no")) % 2 == 1
    return (
        good.join(bad, "turn")
        .where(few_bad | few_good)
        .select(
            F.when(turned, 0.0).otherwise(1.0).alias("label"),
            array_to_vector(F.zip_with("good", "bad", lambda g, b: F.when(turned, b - g).otherwise(g - b))).alias("features"),
        )
    )


def learn_weights(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights of the measures, and the score quantile below which the share of bad documents lies."""
    labelled = cut_lineage(labelled.select("doc_id", "quality", F.array(*measures()).alias("x")))
    rows, good = labelled.agg(F.count("*"), F.sum("quality")).first()
    if not rows or good in (0, rows):
        return [0.0] * len(measures()), 0.0
    model = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(preference_pairs(labelled))
    weights = model.coefficients.tolist()
    score = sum((F.col("x")[k] * w for k, w in enumerate(weights)), F.lit(0.0))
    cut = exact_quantiles(labelled.select(score.alias("score")), ["score"], [(rows - good - 0.5) / (rows - 1)])["score"][0]
    return weights, cut


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document from 0 to 1, learned from ``labels`` (doc_id, quality).

    The weights come from all labelled documents outside the held-out quarter.  The score quantile that matches their share of bad
    documents becomes ``GOOD``.  If the labels lack either class, every score
    is ``GOOD``.

    Returns one row per row of ``documents``: doc_id, held_out, score and
    predicted (1 from ``GOOD``).  Null and empty texts are scored as texts
    without words; repeated rows get equal scores; other columns are ignored.
    """
    counts = cut_lineage(text_counts(documents))
    weights, cut = learn_weights(labelled_rows(counts, labels))
    raw = sum((m * w for m, w in zip(measures(), weights)), F.lit(0.0)) - cut
    score = F.when(raw == 0, GOOD).otherwise(1 / (1 + F.exp(-raw - math.log(GOOD / (1 - GOOD)))))
    return counts.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores for the whole document table."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
