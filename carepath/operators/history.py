"""Per-patient stay history: order, previous stay, gap and 30-day labels.

Stays of a patient are ordered by admission_date, then stay_id.  A plain
``Window.partitionBy(patient_id)`` would put every stay of one patient in one
task, and one patient may hold a large share of all stays.  The history is
therefore computed in two levels:

1. inside each (patient_id, admission_date) group, by stay_id -- small groups;
2. across days, on a one-row-per-(patient, day) summary whose size per
   patient is bounded by the calendar, not by the data volume.

The first stay of each day takes as its predecessor the last stay of the
patient's previous admission day; later stays of the day take the stay just
before them.  The result is identical to the single ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.values import days_between


def stay_history(
    stays: DataFrame,
    patient: str = "patient_id",
    admit: str = "admission_date",
    discharge: str = "discharge_date",
    stay: str = "stay_id",
) -> DataFrame:
    """Adds is_readmission, previous_stay_id, previous_admission_date,
    previous_discharge_date and days_since_last_discharge.

    ``stays`` must hold one row per stay_id.  Stays with a NULL patient or
    admission date are kept with a NULL history (they are nobody's
    predecessor).
    """
    prev_struct = F.struct(
        F.col(stay).alias("sid"), F.col(admit).alias("adm"), F.col(discharge).alias("dis")
    )
    has_keys = F.col(patient).isNotNull() & F.col(admit).isNotNull()

    in_day = Window.partitionBy(patient, admit).orderBy(stay)
    level1 = stays.withColumns(
        {
            "_rank_in_day": F.row_number().over(in_day),
            "_prev_in_day": F.lag(prev_struct).over(in_day),
        }
    )
    # One row per (patient, day): its last stay; then each day's predecessor day.
    # Grouping the windowed rows reuses their (patient, day) partitioning, so
    # the stays are scanned and shuffled once.
    # A day without a date sorts last, so it is never a predecessor; rows
    # without keys are masked below.
    days = level1.groupBy(patient, admit).agg(F.max_by(prev_struct, F.col(stay)).alias("_last"))
    across = Window.partitionBy(patient).orderBy(F.col(admit).asc_nulls_last())
    days = days.select(patient, admit, F.lag("_last").over(across).alias("_prev_day_last"))
    # Rows without a patient or admission date match no day and keep a NULL history.
    joined = level1.join(days, [patient, admit], "left")
    prev = F.when(
        has_keys,
        F.when(F.col("_rank_in_day") == 1, F.col("_prev_day_last")).otherwise(F.col("_prev_in_day")),
    )
    return (
        joined.withColumn("_prev", prev)
        .withColumns(
            {
                "is_readmission": F.col("_prev").isNotNull(),
                "previous_stay_id": F.col("_prev.sid"),
                "previous_admission_date": F.col("_prev.adm"),
                "previous_discharge_date": F.col("_prev.dis"),
            }
        )
        .withColumn(
            "days_since_last_discharge", days_between(admit, "previous_discharge_date")
        )
        .drop("_rank_in_day", "_prev_in_day", "_prev_day_last", "_prev")
    )


def thirty_day_labels(df: DataFrame, gap: str = "days_since_last_discharge", days: int = 30) -> DataFrame:
    """Adds the two 30-day labels.

    readmitted_30_days: gap between 0 and ``days`` inclusive (false for NULL).
    is_30day_readmission: 1 when the gap is at most ``days``, negative gaps
    (overlapping stays) included, else 0.
    """
    g = F.col(gap)
    return df.withColumns(
        {
            "readmitted_30_days": F.coalesce(g.between(0, days), F.lit(False)),
            "is_30day_readmission": F.when(g <= days, F.lit(1)).otherwise(F.lit(0)),
        }
    )
