"""Set-based keyed upsert with audit times.

A batch of changes is reduced to its last row per key (an aggregation, so one
hot key is combined map-side), then merged into the target with one full
outer join.  Supplied values overwrite, NULLs included; ``updated_at`` moves
only when a value really changed, which makes reloading a batch a no-op.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(batch: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as columns ``cols``."""
    return batch.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order])).alias("_r")
    ).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def merge_upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    cols: Sequence[str],
    at: dt.datetime,
    created: str = "created_at",
    updated: str = "updated_at",
) -> DataFrame:
    """Merge one row per key of ``changes`` into ``target``.

    New keys are inserted with created = updated = ``at``; existing keys take
    every supplied column and keep ``created``; ``updated`` becomes ``at``
    only if some value differs (NULL-safe).  Untouched rows pass unchanged.
    Adds ``_inserted`` and ``_changed`` flags for load reports.
    """
    ts_type = dict(target.dtypes).get(created, "timestamp")
    now: Column = F.lit(at).cast(ts_type)
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols], F.col(created).alias("_t_c"),
                      F.col(updated).alias("_t_u"), F.lit(True).alias("_in_t"))
    u = changes.select(key, *[F.col(c).alias(f"_u_{c}") for c in cols], F.lit(True).alias("_in_u"))
    j = t.join(u, key, "full")
    in_t, in_u = F.col("_in_t").isNotNull(), F.col("_in_u").isNotNull()
    changed = None
    for c in cols:
        diff = ~F.col(f"_t_{c}").eqNullSafe(F.col(f"_u_{c}"))
        changed = diff if changed is None else (changed | diff)
    out = j.select(
        key,
        *[F.when(in_u, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in cols],
        F.when(in_t, F.col("_t_c")).otherwise(now).alias(created),
        F.when(~in_t, now).when(in_u & changed, now).otherwise(F.col("_t_u")).alias(updated),
        (~in_t).alias("_inserted"),
        (in_t & in_u & changed).alias("_changed"),
    )
    return out
