"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Age groups of the readmission reports: right-closed bins on these edges.
AGE_EDGES = (0, 18, 35, 50, 65, 80, 120)
AGE_LABELS = ("0-18", "19-35", "36-50", "51-65", "66-80", "81+")

# Length-of-stay bands, right-closed on these edges (days).
STAY_EDGES = (0, 1, 3, 7, 14, 30, 100)
STAY_LABELS = ("1 day", "2-3 days", "4-7 days", "8-14 days", "15-30 days", "30+ days")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Dirty text to double: trimmed text matching NUMBER_PATTERN, else NULL.

    A regex guard comes first because a bare cast accepts forms such as
    ``'1d'`` or ``'NaN'`` that the feeds mean as missing.
    """
    t = F.trim(col_of(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (dates); NULL when either is NULL."""
    return F.datediff(col_of(end), col_of(start))


def right_closed_bin(
    c: str | Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label of the bin ``(edges[i], edges[i+1]]`` holding the value; NULL outside."""
    x = col_of(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bin_order(label: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of a bin label in ``labels``."""
    x = col_of(label)
    expr = None
    for i, lab in enumerate(labels, start=1):
        expr = F.when(x == lab, F.lit(i)) if expr is None else expr.when(x == lab, F.lit(i))
    return expr


def age_group(age: str | Column = "age") -> Column:
    return right_closed_bin(age, AGE_EDGES, AGE_LABELS)


def length_band(length: str | Column = "length_of_stay") -> Column:
    return right_closed_bin(length, STAY_EDGES, STAY_LABELS)


def readmission_label(readmitted: str | Column = "readmitted") -> Column:
    """1 for 'yes', 0 for 'no' (trimmed, lower-cased); NULL for anything else."""
    t = F.lower(F.trim(col_of(readmitted)))
    return F.when(t == "yes", F.lit(1)).when(t == "no", F.lit(0))


def combine_key(a: str | Column, b: str | Column, sep: str = "_") -> Column:
    """``a + sep + b``; NULL when either side is NULL (unlike concat_ws)."""
    return F.concat(col_of(a), F.lit(sep), col_of(b))


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator as double; NULL on an empty denominator."""
    return F.try_divide(col_of(numerator).cast("double") * 100.0, col_of(denominator))


# Drug condition categories: keyword groups in rule order; when several groups
# match, the last one wins.
CONDITION_RULES = (
    ("diabetes", ("diabetes", "type 2", "type 1", "blood sugar")),
    ("heart", ("heart", "cardiac", "cardiovascular")),
    ("respiratory", ("asthma", "copd", "respiratory", "lung")),
    ("pain", ("pain", "arthritis", "inflammation")),
)

# Release-form suffixes deleted (with their leading space) from brand names, in
# this order, to get a generic name.
RELEASE_SUFFIXES = (" xr", " er", " sr", " cr", " ir", " dr", " xl", " hct")


def condition_category(condition: str | Column) -> Column:
    """Text before the first comma, overridden by keyword groups (last match wins)."""
    c = col_of(condition)
    low = F.lower(c)
    expr = F.substring_index(c, ",", 1)
    for category, words in CONDITION_RULES:
        hit = None
        for w in words:
            m = F.instr(low, w) > 0
            hit = m if hit is None else (hit | m)
        expr = F.when(hit, F.lit(category)).otherwise(expr)
    return expr


def generic_name(drug: str | Column, drug_type: str | Column) -> Column:
    """Lower-cased drug name; brand names also lose release-form suffixes."""
    low = F.lower(col_of(drug))
    stripped = low
    for s in RELEASE_SUFFIXES:
        stripped = F.replace(stripped, F.lit(s), F.lit(""))
    is_generic = F.lower(col_of(drug_type)) == "generic"
    return F.when(is_generic, low).otherwise(stripped)
