"""Structured Streaming versions of the stay, patient and lab jobs.

Each job reads Parquet files as they land in a folder (``readStream``), keeps
its progress in a checkpoint folder so a restarted query neither loses nor
repeats input, and writes to an output folder.  ``run_*`` functions start the
query with ``trigger(availableNow=True)`` by default, wait for it and return
the resulting table; pass ``continuous=True`` to keep it running on a
processing-time trigger instead.

Sinks that must change earlier output (upserts, corrected alerts, running
counts) use ``foreachBatch`` and append to one ``batch=<id>`` folder per
micro-batch.  A batch replayed after a failure computes the same rows (its
input offsets and its batch timestamp come from the checkpoint), so readers
drop repeated rows and then take, per key, the row of the greatest batch id
(the folder name is read back as the ``batch`` column).  Nothing is deleted.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepath.operators.history import stay_history, thirty_day_labels
from carepath.plans.loading import PATIENT_COLUMNS, conform_updates, validate_patient_batches
from carepath.operators.upsert import last_per_key, merge_upsert

STAY_SCHEMA = (
    "stay_id string, patient_id string, admission_date date, discharge_date date, "
    "length_of_stay int, n_outpatient int, n_inpatient int, n_emergency int, "
    "admission_type string, discharge_disposition string, admission_source string, "
    "room_number string, billing_amount decimal(10,2), hospital string, "
    "medical_condition string, received_at timestamp_ntz"
)
UPDATE_SCHEMA = (
    "update_id bigint, batch_id bigint, received_at timestamp_ntz, patient_id string, "
    "patient_name string, age int, gender string, blood_type string, race string, "
    "marital_status string, language string, socioeconomic_status string, insurance string, "
    "zipcode string"
)
LAB_SCHEMA = (
    "result_id string, patient_id string, stay_id string, test_name string, test_result string, "
    "test_time timestamp_ntz, unit string, normal_range string, abnormal_flag string, "
    "received_at timestamp_ntz"
)
# Files read per micro-batch when draining a landing folder.
FILES_PER_TRIGGER = 4


def landing_stream(spark: SparkSession, folder: str, schema: str, files: int = FILES_PER_TRIGGER) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
            .parquet(folder))


def run_stream(writer, checkpoint: str, continuous: bool, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(processingTime="30 seconds") if continuous else writer.trigger(availableNow=True)
    q = writer.start()
    if not continuous:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def _latest_per_key(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Rows of the greatest batch id per key from ``folder/batch=<id>`` outputs."""
    df = spark.read.parquet(folder).distinct()
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


# Stay ingest -------------------------------------------------------------------

def stay_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                continuous: bool = False, files: int = FILES_PER_TRIGGER) -> DataFrame:
    """Append each newly seen stay once to ``out``; re-sent copies are dropped.

    Deduplication keeps every stay_id seen in the state store (no watermark:
    rows arriving months late must still be ingested once).
    """
    stays = landing_stream(spark, landing, STAY_SCHEMA, files).dropDuplicates(["stay_id"])
    q = run_stream(stays.writeStream.format("parquet").option("path", out).outputMode("append"),
             checkpoint, continuous, "stay_ingest")
    return q if continuous else spark.read.parquet(out)


# Daily admissions ------------------------------------------------------------

def daily_admissions(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     continuous: bool = False, files: int = FILES_PER_TRIGGER) -> DataFrame:
    """Running count of distinct stays per (hospital, admission_date).

    A stay counts however late it arrives: there is no watermark, and the state
    store keeps every stay_id seen.
    """
    stays = landing_stream(spark, landing, STAY_SCHEMA, files).dropDuplicates(["stay_id"])
    counts = stays.groupBy("hospital", "admission_date").agg(F.count(F.lit(1)).alias("admissions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/batch={batch_id}")

    q = run_stream(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, continuous,
             "daily_admissions")
    if continuous:
        return q
    return (spark.read.parquet(out).distinct()
            .withColumn("_r", F.row_number().over(
                Window.partitionBy("hospital", "admission_date").orderBy(F.desc("batch"))))
            .where("_r = 1").select("hospital", "admission_date", F.col("admissions").cast("long")))


# Lab abnormal counts ----------------------------------------------------------

def lab_abnormal_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        continuous: bool = False, files: int = FILES_PER_TRIGGER) -> DataFrame:
    """Hourly results and abnormal results per normalised test name; late rows count."""
    labs = landing_stream(spark, landing, LAB_SCHEMA, files).where(F.col("test_time").isNotNull())
    flag = F.upper(F.trim("abnormal_flag"))
    counts = labs.groupBy(
        F.lower(F.trim("test_name")).alias("test"),
        F.date_trunc("hour", "test_time").cast("timestamp_ntz").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("results"), F.count_if(flag.isin("H", "L")).alias("abnormal"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/batch={batch_id}")

    q = run_stream(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, continuous,
             "lab_abnormal_counts")
    if continuous:
        return q
    latest = _latest_per_key(spark, out, ["test", "hour"])
    return latest.select("test", "hour", F.col("results").cast("long"), F.col("abnormal").cast("long"))


# Readmission alerts -------------------------------------------------------------

def readmission_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       continuous: bool = False, files: int = FILES_PER_TRIGGER) -> DataFrame:
    """Alerts for stays 0-30 days after the patient's previous discharge.

    Each micro-batch adds its new stays to the stay store, recomputes the
    history of the patients it touched (a late stay can change their later
    stays), and writes for those patients the full alert set with a flag:
    active alerts, and withdrawn ones where an earlier alert no longer holds.
    The current alerts are the latest row per stay that is active.
    """
    stays_dir, alerts_dir = f"{out}/stays", f"{out}/alerts"

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["stay_id"]).persist()
        new.write.mode("append").parquet(
            f"{stays_dir}/batch={batch_id}")
        touched = new.select("patient_id").distinct()
        all_stays = spark.read.parquet(stays_dir).where(F.col("batch") <= batch_id).drop("batch").distinct()
        theirs = all_stays.join(touched, "patient_id", "left_semi").dropDuplicates(["stay_id"])
        hist = thirty_day_labels(stay_history(theirs))
        active = hist.select("stay_id", "patient_id", "previous_stay_id", "days_since_last_discharge",
                             F.col("readmitted_30_days").alias("active"))
        active.write.mode("append").parquet(
            f"{alerts_dir}/batch={batch_id}")
        new.unpersist()

    q = run_stream(landing_stream(spark, landing, STAY_SCHEMA, files).writeStream.foreachBatch(process),
             checkpoint, continuous, "readmission_alerts")
    if continuous:
        return q
    return current_alerts(spark, out)


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    latest = _latest_per_key(spark, f"{out}/alerts", ["stay_id"])
    return latest.where("active").select("stay_id", "patient_id", "previous_stay_id",
                                         "days_since_last_discharge")


# Patient updates ----------------------------------------------------------------

def patient_updates(spark: SparkSession, register: DataFrame, landing: str, out: str,
                    checkpoint: str, continuous: bool = False, files: int = FILES_PER_TRIGGER) -> DataFrame:
    """Apply the patient change feed to the register batch by batch.

    Every received update is kept in an update log (one folder per micro-batch).
    A micro-batch re-validates each batch_id it touched against all of that
    batch's logged rows (rows of one batch may arrive in different
    micro-batches), recomputes the patients those batches name from the base
    register plus all accepted updates, and writes their rows; audit times
    are the processing time of the micro-batch that inserted or changed them.
    """
    log_dir, reg_dir = f"{out}/update_log", f"{out}/register"
    base = register.select("patient_id", *PATIENT_COLUMNS, "created_at", "updated_at")

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch timestamp is fixed in the checkpoint, so a replay stamps the same time.
        first = batch.select("_batch_time").first()
        if first is None:
            return
        now = first[0].replace(microsecond=0)
        batch = batch.drop("_batch_time")
        batch.write.mode("append").parquet(f"{log_dir}/batch={batch_id}")
        log = conform_updates(spark.read.parquet(log_dir).where(F.col("batch") <= batch_id).drop("batch"))
        touched_batches = batch.select("batch_id").distinct()
        patients = (log.join(touched_batches, "batch_id", "left_semi")
                    .where(F.col("patient_id").isNotNull()).select("patient_id").distinct().persist())
        # Every batch that names one of these patients decides their state.
        related = log.join(patients, "patient_id", "left_semi").select("batch_id").distinct()
        accepted, rejected = validate_patient_batches(log.join(related, "batch_id", "left_semi"))
        rejected.join(touched_batches, "batch_id", "left_semi").write.mode("append").parquet(
            f"{out}/quarantine/batch={batch_id}")
        latest = last_per_key(accepted.join(patients, "patient_id", "left_semi"), "patient_id",
                              ["received_at", "update_id"], PATIENT_COLUMNS)
        previous = current_register(spark, base, out, before=batch_id)
        prev_theirs = previous.join(patients, "patient_id", "left_semi")
        base_theirs = base.join(patients, "patient_id", "left_semi")
        # Recompute from the base register, then keep earlier audit times where
        # the values are unchanged since the previous state.
        merged = merge_upsert(base_theirs, latest, "patient_id", PATIENT_COLUMNS, now)
        cols = ["patient_id", *PATIENT_COLUMNS]
        p = prev_theirs.select(*[F.col(c).alias(f"_p_{c}") for c in cols], F.col("created_at").alias("_pc"),
                               F.col("updated_at").alias("_pu"))
        j = merged.join(p, merged["patient_id"] == p["_p_patient_id"], "left")
        same = None
        for c in PATIENT_COLUMNS:
            e = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
            same = e if same is None else same & e
        now_ts = F.lit(now).cast(dict(base.dtypes)["created_at"])
        known = F.col("_p_patient_id").isNotNull()
        rows = j.select(
            *cols,
            F.when(known, F.col("_pc")).otherwise(now_ts).alias("created_at"),
            F.when(known & same, F.col("_pu")).otherwise(now_ts).alias("updated_at"),
            F.lit(False).alias("_deleted"),
        )
        # Patients that were inserted by a batch now rejected leave the register.
        gone = (prev_theirs.join(merged.select("patient_id"), "patient_id", "left_anti")
                .select(*cols, "created_at", "updated_at", F.lit(True).alias("_deleted")))
        rows.unionByName(gone).write.mode("append").parquet(
            f"{reg_dir}/batch={batch_id}")
        patients.unpersist()

    stream = landing_stream(spark, landing, UPDATE_SCHEMA, files).withColumn("_batch_time", F.current_timestamp())
    q = run_stream(stream.writeStream.foreachBatch(process),
             checkpoint, continuous, "patient_updates")
    if continuous:
        return q
    return current_register(spark, base, out)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def current_register(spark: SparkSession, base: DataFrame, out: str,
                     before: int | None = None) -> DataFrame:
    """Base register overlaid with the latest streamed row of each patient
    (only micro-batches before ``before`` when given)."""
    reg_dir = f"{out}/register"
    if not _exists(spark, reg_dir):
        return base
    streamed = spark.read.parquet(reg_dir).distinct()
    if before is not None:
        streamed = streamed.where(F.col("batch") < before)
    w = Window.partitionBy("patient_id").orderBy(F.desc("batch"))
    latest = streamed.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")
    untouched = base.join(latest.select("patient_id"), "patient_id", "left_anti")
    return untouched.unionByName(latest.where(~F.col("_deleted")).select(*base.columns))
