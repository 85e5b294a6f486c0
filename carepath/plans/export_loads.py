"""Load CSV exports of stays into one stored table that grows with their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources import snapshots
from carepath.sources.io import add_columns, read_csv_text, stored_table, typed
from carepath.sources.tables import written

#: Columns that every export has, and those that exports got later.
FIRST_COLUMNS = (
    "stay_id string, patient_id string, admission_date date, discharge_date date, length_of_stay int, "
    "admission_type string, discharge_disposition string, admission_source string"
)
LATER_COLUMNS = "n_outpatient int, n_inpatient int, n_emergency int, room_number string, billing_amount decimal(10,2)"
COLUMN_ORDER = (
    "stay_id", "patient_id", "admission_date", "discharge_date", "length_of_stay", "n_outpatient", "n_inpatient", "n_emergency",
    "admission_type", "discharge_disposition", "admission_source", "room_number", "billing_amount",
)
#: Ids are text as it stands: 'NA' is an id there.
KEYS = ("stay_id", "patient_id")


def load_export(spark: SparkSession, export: str, table: str, rejects: str) -> dict:
    """Add the stays of one CSV export that the table at path ``table`` does not have yet.

    The table is created by the first export and gains the columns that a later
    one brings.  Rows with a value that does not fit its column, or without admission date, go to folder ``rejects``
    with the names of these columns.  Loading an export again inserts nothing.

    Returns the counts processed, inserted and rejected.
    """
    text = read_csv_text(spark, export)
    later = [c for c in LATER_COLUMNS.split(", ") if c.split()[0] in text.columns]
    schema = ", ".join([FIRST_COLUMNS, *later])
    # Parsed once: the typed rows are counted, split and joined from here.
    rows = written(typed(text, schema, KEYS), "typed-stays")
    dated = F.col("admission_date").isNotNull()
    rejected = rows.where((F.size("misfits") > 0) | ~dated)
    rejected.withColumn("misfits", F.when(dated | F.array_contains("misfits", "admission_date"), F.col("misfits"))
                        .otherwise(F.array_append("misfits", F.lit("admission_date")))).write.mode("append").parquet(rejects)
    stays = rows.where((F.size("misfits") == 0) & dated).drop("misfits").distinct()
    if snapshots.path_exists(spark, table):
        add_columns(spark, table, schema)
        before = stored_table(spark, table)
        stays = written(stays.join(before.select("stay_id"), "stay_id", "left_anti"), "new-stays")
    else:
        stays = written(stays, "new-stays")
    stays.write.mode("append").parquet(table)
    return {"processed": rows.count(), "inserted": stays.count(), "rejected": rejected.count()}


def load_exports(spark: SparkSession, exports: Sequence[str], out: str) -> DataFrame:
    """Load CSV exports, oldest first, into the table ``stays`` below ``out``; a report of the counts per file is saved beside it.

    Returns the whole table: one row per stay_id.  Stays of exports without
    the later columns have NULL there.  Everything else is as in the files,
    but for text that spells a missing value.
    """
    report = [{"file": export, **load_export(spark, export, f"{out}/stays", f"{out}/rejected")} for export in exports]
    number = 1 + len(snapshots.child_names(spark, f"{out}/reports"))
    snapshots.write_records(spark, report, f"{out}/reports/load_{number:06d}")
    return stored_table(spark, f"{out}/stays").select(*COLUMN_ORDER)
