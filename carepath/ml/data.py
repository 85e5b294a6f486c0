"""Model inputs from the diabetes encounter extract: roles, labels, splits, folds.

Splits are functions of (record_id, seed) through a hash, so the same input in
any order or partitioning gives the same split.  The stratified split and the
folds cut each class at exact ranks of that hash (see ``operators.ranks``).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.values import readmission_label
from carepath.operators.ranks import rank_cuts, unit_hash

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
TARGET_NAMES = ("readmitted_30_days", "is_30day_readmission", "is_readmission")
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def feature_roles(df: DataFrame) -> list[tuple[str, int, str]]:
    """(column, position, role) with role target, identifier, dropped, numeric or categorical."""
    names = df.columns
    target = next((t for t in TARGET_NAMES if t in names), None)
    if target is None:
        target = next((c for c in names if "readmi" in c.lower()), None)
    out = []
    for i, (c, t) in enumerate(df.dtypes, start=1):
        if c == target:
            role = "target"
        elif c.lower().endswith("_id"):
            role = "identifier"
        elif "date" in c.lower():
            role = "dropped"
        elif t in NUMERIC_TYPES or t.startswith("decimal"):
            role = "numeric"
        else:
            role = "categorical"
        out.append((c, i, role))
    return out


def labelled_records(records: DataFrame) -> DataFrame:
    """Records with a 'yes'/'no' label as int column ``label``; others dropped."""
    return records.withColumn("label", readmission_label("readmitted")).where(F.col("label").isNotNull())


def random_split(df: DataFrame, key: str = "record_id", seed: int = SEED,
                 test: float = TEST_SHARE) -> DataFrame:
    """Adds ``split``: each row independently 'test' with probability ``test``."""
    return df.withColumn(
        "split", F.when(unit_hash(key, seed) < test, F.lit("test")).otherwise(F.lit("train"))
    )


def _class_counts(df: DataFrame, label: str) -> dict[str, int]:
    return {str(r[0]): r[1] for r in df.groupBy(label).count().collect()}


def stratified_test_counts(counts: dict[str, int], test: float = TEST_SHARE) -> dict[str, int]:
    """Per-class test counts: floor or ceil of test * n_c, summing to ceil(test * n)."""
    share = Fraction(str(test))
    n = sum(counts.values())
    want = math.ceil(share * n)
    base = {c: math.floor(share * k) for c, k in counts.items()}
    extra = want - sum(base.values())
    order = sorted(counts, key=lambda c: (-(share * counts[c] - base[c]), c))
    for c in order[:extra]:
        if share * counts[c] > base[c]:
            base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str = "record_id", label: str = "label",
                     seed: int = SEED, test: float = TEST_SHARE) -> DataFrame:
    """Adds ``split``: the rows of each class with the smallest hashes are 'test'.

    The test set has ceil(test * n) rows and each class's count is within one
    of test * n_c.
    """
    cuts = {c: [k] for c, k in stratified_test_counts(_class_counts(df, label), test).items()}
    hashed = df.withColumn("_h", unit_hash(key, seed))
    beyond = rank_cuts(hashed, label, "_h", key, cuts)
    return hashed.withColumn(
        "split", F.when(beyond == 0, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h")


def stratified_folds(df: DataFrame, key: str = "record_id", label: str = "label",
                     folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Adds ``fold`` (1..folds): class c's rows split at hash ranks floor(k n_c / folds)."""
    counts = _class_counts(df, label)
    cuts = {c: [math.floor(k * n / folds) for k in range(1, folds)] for c, n in counts.items()}
    hashed = df.withColumn("_h", unit_hash(key, seed + 1))
    return hashed.withColumn("fold", (rank_cuts(hashed, label, "_h", key, cuts) + 1).cast("int")).drop("_h")


def labelled_split(records: DataFrame, seed: int = SEED) -> DataFrame:
    """Labelled records with the stratified 80/20 ``split``."""
    return stratified_split(labelled_records(records), seed=seed)
