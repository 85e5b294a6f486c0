"""Quality rules learned as an ordered list of threshold conditions.

Sequential covering: a rule grows condition by condition until it covers only
low-quality documents, loses the conditions that do not hold up on rows kept
aside, and joins the list if it is precise there.  The rows it covers are then
left out and the next rule is learned.  The list becomes one Spark conditional
expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.text_stats import labelled_sample, text_counts
from carepath.llm.words import rows_of
from carepath.sources.tables import cut_lineage, read_table

#: Labelled documents that rules are learned from, at most.
SAMPLE_ROWS = 20_000
#: Share of low-quality documents among those a rule covers, on rows kept aside.
PRECISION = 0.95
MOST_CONDITIONS = 4
MOST_RULES = 16
MEASURES = ("n_words", "chars_per_word", "symbols_per_word", "dup_line_share", "repeat_share")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        value = values[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


def with_measures(counts: DataFrame) -> DataFrame:
    """Add the measures that rules test; each is 0 for a text without words."""
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return counts.withColumns(
        {
            "chars_per_word": share("word_chars", "n_words"),
            "symbols_per_word": share("n_symbols", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        }
    )


def _covered(rule: list[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(c.covers(values) for c in rule)])


def _grow(values: dict[str, np.ndarray], low: np.ndarray) -> list[Condition]:
    """Add the condition with the highest information gain until only low-quality rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(low), bool)
    while len(rule) < MOST_CONDITIONS and (inside & ~low).any():
        before = np.log2(low[inside].mean())
        best, gain = None, 1e-9
        for measure, value in values.items():
            cuts = np.unique(np.quantile(value[inside & low], np.linspace(0, 1, 33)))
            edges = np.unique(np.quantile(value[inside], np.linspace(0, 1, 33)))
            for threshold in np.unique(np.concatenate([cuts, edges, (cuts[1:] + cuts[:-1]) / 2])).tolist():
                for above in (True, False):
                    hit = inside & (value > threshold if above else value <= threshold)
                    right = (hit & low).sum()
                    if right and (new := right * (np.log2(right / hit.sum()) - before)) > gain:
                        best, gain = Condition(measure, above, threshold), new
        if best is None:
            break
        value = values[best.measure][inside]
        below, over = value[value <= best.threshold], value[value > best.threshold]
        if len(below) and len(over):  # half way between the nearest values on either side
            best = Condition(best.measure, best.above, float(below.max() + over.min()) / 2)
        rule.append(best)
        inside &= best.covers(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], low: np.ndarray) -> list[list[Condition]]:
    """An ordered list of rules for the rows that ``low`` marks; empty if none is precise enough."""
    aside = np.arange(len(low)) % 3 == 2
    rules: list[list[Condition]] = []
    left = np.ones(len(low), bool)
    while len(rules) < MOST_RULES:
        grow, prune = left & ~aside, left & aside
        if not (low & grow).any():
            break
        rule = _grow({k: v[grow] for k, v in values.items()}, low[grow])

        def worth(length: int) -> tuple[float, int]:
            hit = prune & _covered(rule[:length], values, len(low))
            right = int((hit & low).sum())
            return (right + 1) / (int(hit.sum()) + 2), right

        if not rule:
            break
        rule = rule[: max(range(1, len(rule) + 1), key=worth)]
        hit = prune & _covered(rule, values, len(low))
        if not hit.any() or (hit & low).sum() < PRECISION * hit.sum():
            break
        rules.append(rule)
        left &= ~_covered(rule, values, len(low))
    return rules


def rejected_by(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that covers a row, from 1; 0 if none does."""
    verdict = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        condition = rule[0].column()
        for more in rule[1:]:
            condition &= more.column()
        verdict = F.when(condition, number).otherwise(verdict)
    return verdict


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    A document fails the base rules with fewer than 50 words or with more than
    half of its words in repeated three-word windows.  The others are judged by
    rules learned from ``labels`` (doc_id, quality), of which at most
    ``SAMPLE_ROWS`` are used.  Without usable labels there are no learned rules.

    Returns one row per row of ``documents``: doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, rule (the
    learned rule that rejects it, else 0) and text_hash, which tells rows with
    one doc_id apart.  A null text has no words.
    """
    counts = with_measures(cut_lineage(text_counts(documents)))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    sample = labelled_sample(counts.where(~base_failed), labels, SAMPLE_ROWS).select("quality", *MEASURES)
    sample = cut_lineage(sample).toPandas()  # else every task would send its own sample to the driver
    rules = learn_rules({m: sample[m].to_numpy(float) for m in MEASURES}, sample["quality"].to_numpy() == 0)
    return counts.withColumns({"base_failed": base_failed, "rule": rejected_by(rules)}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule", "text_hash",
    )


def accepted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, repeated rows included."""
    return rows_of(documents, judge(documents, labels).where("kept")).select(*documents.columns)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdicts for the whole document table."""
    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
