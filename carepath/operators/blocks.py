"""Distributed all-pairs work between two point sets, in bounded blocks.

Exact nearest neighbours and exact silhouettes need every (left, right)
distance.  Rows are hashed into blocks; each left row is sent to every right
block and each right row to every left block, and a cogrouped pandas function
receives exactly one left block and one right block.  Distances are computed
there piece by piece with NumPy and reduced (top-k, sums per cluster) before
anything leaves the task, so no pair is ever materialised as a row and no group
holds more than two blocks.

Rows are exchanged once per block of the other side, so blocks are as large as
``block_rows`` allows; only small inputs are cut further, to have GROUPS tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one side that a task holds, at most on average.
BLOCK_ROWS = 65_536
#: Pairs of blocks that an input is cut into, if its blocks keep SMALLEST_BLOCK rows.
GROUPS = 64
SMALLEST_BLOCK = 2048


def block_count(n: int, block_rows: int = BLOCK_ROWS) -> int:
    return max(1, math.ceil(n / block_rows))


def block_counts(left: int, right: int, block_rows: int = BLOCK_ROWS) -> tuple[int, int]:
    """Blocks per side: the side with larger blocks is cut until there are GROUPS pairs."""
    nl, nr = block_count(left, block_rows), block_count(right, block_rows)
    while nl * nr < GROUPS and max(left / nl, right / nr) > SMALLEST_BLOCK:
        if left / nl >= right / nr:
            nl += 1
        else:
            nr += 1
    return nl, nr


def _assign(df: DataFrame, key: str, blocks: int, seed: int) -> F.Column:
    return (F.abs(F.xxhash64(F.col(key).cast("string"), F.lit(seed))) % blocks).cast("int")


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    fn: Callable,
    schema: str,
    block_rows: int = BLOCK_ROWS,
    seed: int = 17,
) -> DataFrame:
    """Run ``fn(left_block_pdf, right_block_pdf)`` for every pair of blocks."""
    nl, nr = block_counts(left.count(), right.count(), block_rows)
    lb = left.withColumn("_lb", _assign(left, left_key, nl, seed)).withColumn(
        "_rb", F.explode(F.sequence(F.lit(0), F.lit(nr - 1)))
    )
    rb = right.withColumn("_rb", _assign(right, right_key, nr, seed + 1)).withColumn(
        "_lb", F.explode(F.sequence(F.lit(0), F.lit(nl - 1)))
    )
    # One task per pair of blocks; adaptive execution would join small ones whose work is long.
    return (
        lb.repartition(nl * nr, "_lb", "_rb").groupBy("_lb", "_rb")
        .cogroup(rb.repartition(nl * nr, "_lb", "_rb").groupBy("_lb", "_rb"))
        .applyInPandas(fn, schema)
    )
