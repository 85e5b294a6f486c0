"""Other sources and sinks: CSV feeds, SQL, JDBC, typed warehouse tables.

* ``read_csv``: header CSV where the usual missing-value spellings are NULL.
* ``read_sql``: a parameterised Spark SQL query; ``read_jdbc`` a partitioned
  JDBC read for external databases.
* ``read_first_available``: the first source that exists and has rows.
* ``WAREHOUSE_SCHEMAS`` / ``write_table``: the eleven warehouse tables with
  their types, created on first write and appended to afterwards.
* ``evolve_schema``: bring rows of an older table layout to the current one.
* ``write_csv`` / ``read_csv_text`` / ``typed``: CSV exports that keep every
  character, read as text and typed without losing a value unseen.
* ``stored_table`` / ``add_columns``: a stored table that gains columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that CSV feeds use for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "None", "null", "NaN")


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Header CSV; every missing-value token reads as NULL before typing.

    Without a schema all columns are read as text and typed by sampling-free
    rules: a column whose non-missing values all cast to a number or date
    takes that type.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    cleaned = raw.select(*[
        F.when(F.trim(F.col(f"`{c}`")).isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])
    if schema is not None:
        st = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        return cleaned.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in st.fields])
    return infer_types(cleaned)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV that keeps outer spaces, quotes and line breaks; a NULL is an empty field."""
    (df.write.option("header", True).option("quoteAll", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every value as the text that stands there; an empty field is an empty text."""
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("mode", "FAILFAST").csv(path))
    return raw.fillna("")


def typed(rows: DataFrame, schema: str, keys: Sequence[str] = ()) -> DataFrame:
    """Text rows in the columns and types of ``schema``, and ``misfits``: the columns whose text does not fit.

    Exact missing-value tokens are NULL, except in ``keys``.  A column that
    ``rows`` lack is an error.
    """
    fields = T.StructType.fromDDL(schema).fields
    absent = [f.name for f in fields if f.name not in rows.columns]
    if absent:
        raise ValueError(f"the file lacks {', '.join(absent)}")
    texts = {f.name: F.col(f"`{f.name}`") for f in fields}
    texts = {name: text if name in keys else F.when(~text.isin(*MISSING_TOKENS), text) for name, text in texts.items()}
    values = {f.name: texts[f.name].try_cast(f.dataType) for f in fields}
    misfits = [F.when(texts[name].isNotNull() & values[name].isNull(), F.lit(name)) for name in texts]
    return rows.select(*[value.alias(name) for name, value in values.items()], F.array_compact(F.array(*misfits)).alias("misfits"))


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to bigint, double or date when all its values allow it."""
    checks = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        present = col.isNotNull()
        checks += [
            F.count_if(present & col.try_cast("bigint").isNull()).alias(f"i{i}"),
            F.count_if(present & ~col.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")).alias(f"d{i}"),
            F.count_if(present & F.try_to_date(col, "yyyy-MM-dd").isNull()).alias(f"t{i}"),
            F.count(col).alias(f"n{i}"),
        ]
    row = df.agg(*checks).first()
    out = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        if row[f"n{i}"] == 0:
            out.append(col.alias(c))
        elif row[f"i{i}"] == 0:
            out.append(col.cast("bigint").alias(c))
        elif row[f"d{i}"] == 0:
            out.append(col.cast("double").alias(c))
        elif row[f"t{i}"] == 0:
            out.append(F.to_date(col, "yyyy-MM-dd").alias(c))
        else:
            out.append(col.alias(c))
    return df.select(*out)


def read_sql(spark: SparkSession, query: str, **params) -> DataFrame:
    """A parameterised SQL query (``:name`` markers) over registered tables and views."""
    return spark.sql(query, args=params or None)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 16,
              properties: dict | None = None) -> DataFrame:
    """JDBC read split into ``partitions`` range queries on a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def read_first_available(spark: SparkSession, sources: Sequence[tuple[str, str]]) -> DataFrame:
    """The first source that exists and has a row.

    ``sources`` lists (kind, where) pairs tried in order: ("parquet", path),
    ("csv", path), ("table", name) for a table or view, or ("latest", "root:name")
    for the newest snapshot.  No usable source is an error.
    """
    from carepath.sources import snapshots

    tried = []
    for kind, where in sources:
        df = None
        try:
            if kind == "table":
                if spark.catalog.tableExists(where):
                    df = spark.table(where)
            elif kind == "latest":
                root, name = where.rsplit(":", 1)
                df = snapshots.read_latest(spark, root, name)
            elif kind == "csv":
                df = read_csv(spark, where)
            elif kind == "parquet":
                df = spark.read.parquet(where)
        except Exception as exc:  # an unreadable source falls through to the next
            tried.append(f"{kind}:{where} ({type(exc).__name__})")
            continue
        if df is not None and not df.isEmpty():
            return df
        tried.append(f"{kind}:{where} (absent or empty)")
    raise FileNotFoundError("no usable source: " + "; ".join(tried))


# Warehouse table layouts as DDL (column order as stored).  Text length limits live
# in ``plans.integrity.LENGTH_LIMITS``.
WAREHOUSE_SCHEMAS = {
    "patients": (
        "patient_id string, patient_name string, age int, gender string, blood_type string, "
        "race string, marital_status string, language string, socioeconomic_status string, "
        "insurance_type string, zip_code string, created_at timestamp, updated_at timestamp"),
    "hospital_stays": (
        "stay_id string, patient_id string, admission_date date, discharge_date date, "
        "length_of_stay int, n_outpatient int, n_inpatient int, n_emergency int, "
        "admission_type string, discharge_disposition string, admission_source string, "
        "room_number string, billing_amount decimal(10,2), is_readmission boolean, "
        "previous_stay_id string, days_since_last_discharge int, created_at timestamp, updated_at timestamp"),
    "diagnoses": (
        "diagnosis_id string, stay_id string, icd_code string, icd_version int, description string, "
        "diagnosis_type string, is_primary boolean, created_at timestamp, updated_at timestamp"),
    "procedures": (
        "procedure_id string, stay_id string, procedure_code string, procedure_date date, "
        "description string, created_at timestamp, updated_at timestamp"),
    "medications": (
        "medication_id string, stay_id string, medication_name string, ndc_code string, dosage string, "
        "frequency string, start_date date, end_date date, created_at timestamp, updated_at timestamp"),
    "lab_results": (
        "result_id string, stay_id string, test_name string, test_date timestamp_ntz, result_value string, "
        "unit string, reference_range string, abnormal_flag string, created_at timestamp, updated_at timestamp"),
    "comorbidities": (
        "comorbidity_id string, patient_id string, condition_name string, icd_code string, "
        "diagnosed_date date, created_at timestamp, updated_at timestamp"),
    "lab_test_results": (
        "test_id string, patient_id string, stay_id string, test_name string, test_result string, "
        "test_date date, normal_range string, created_at timestamp, updated_at timestamp"),
    "facilities": (
        "facility_id string, facility_name string, state string, measure_name string, "
        "excess_readmission_ratio decimal(5,4), predicted_readmission_rate decimal(5,4), "
        "expected_readmission_rate decimal(5,4), number_of_readmissions int, start_date date, "
        "end_date date, created_at timestamp, updated_at timestamp"),
    "drug_performance": (
        "drug_id string, drug_name string, condition string, indication string, drug_type string, "
        "reviews_count int, effectiveness_score decimal(5,2), ease_of_use_score decimal(5,2), "
        "satisfaction_score decimal(5,2), additional_info string, created_at timestamp, updated_at timestamp"),
    "medication_drug_performance": (
        "id string, medication_id string, drug_id string, created_at timestamp"),
}


def conform_to(df: DataFrame, table: str) -> DataFrame:
    """Rows in the table's column order and types; absent columns are NULL."""
    schema = T.StructType.fromDDL(WAREHOUSE_SCHEMAS[table])
    cols = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in cols else F.lit(None)).try_cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def write_table(df: DataFrame, table: str, path: str) -> str:
    """Append rows to a warehouse table stored as Parquet at ``path``, in its layout.

    A value that does not fit its column is an error, and nothing is written.
    """
    types = {f.name: f.dataType for f in T.StructType.fromDDL(WAREHOUSE_SCHEMAS[table]) if f.name in df.columns}
    lost = df.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(c) for c, t in types.items()]).first()
    misfits = {c: n for c, n in lost.asDict().items() if n}
    if misfits:
        raise ValueError(f"values that do not fit table {table}: {misfits}")
    conform_to(df, table).write.mode("append").parquet(path)
    return path


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """A table stored as Parquet with all columns it ever got; rows written before have NULL in later ones."""
    return spark.read.option("mergeSchema", True).parquet(path)


def add_columns(spark: SparkSession, path: str, schema: str) -> list[str]:
    """Add the columns of ``schema`` that the table at ``path`` lacks; stored rows are not rewritten.

    A column that is there with another type is an error.
    """
    now = {f.name: f for f in stored_table(spark, path).schema}
    wanted = T.StructType.fromDDL(schema).fields
    changed = [f.name for f in wanted if f.name in now and now[f.name].dataType != f.dataType]
    if changed:
        raise ValueError(f"columns stored with another type: {', '.join(changed)}")
    added = [f for f in wanted if f.name not in now]
    if added:  # the layout of an empty file counts too
        spark.createDataFrame([], T.StructType([*now.values(), *added])).write.mode("append").parquet(path)
    return [f.name for f in added]


def evolve_schema(old: DataFrame, table: str) -> DataFrame:
    """Rows written under an older layout, brought to the current one: columns
    added later appear at their stated positions with NULL for old rows."""
    return conform_to(old, table)
