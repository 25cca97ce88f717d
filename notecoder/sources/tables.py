"""Typed access to the source tables of a coding project.

A project folder holds one Parquet dataset per table.  Readers select columns
by name, so extra columns are ignored and Catalyst prunes unread ones at the
scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOTES = "noteevents"
DIAGNOSES = "diagnoses_icd"
DICTIONARY = "d_icd_diagnoses"
RUNS = "model_runs"
SCORES = "code_scores"
UPLOADS = "note_uploads"

NOTE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("chartdate", T.DateType()),
    T.StructField("charttime", T.TimestampType()),
    T.StructField("storetime", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("cgid", T.LongType()),
    T.StructField("iserror", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

DIAGNOSIS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("seq_num", T.IntegerType()),
    T.StructField("icd9_code", T.StringType()),
])

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("icd9_code", T.StringType()),
    T.StructField("short_title", T.StringType()),
    T.StructField("long_title", T.StringType()),
])

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("base_model", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("max_length", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("use_section_texts", T.BooleanType()),
    T.StructField("use_binary_indicators", T.BooleanType()),
    T.StructField("use_numerical_features", T.BooleanType()),
    T.StructField("label_order", T.ArrayType(T.StringType())),
    T.StructField("config_json", T.StringType()),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("icd9_code", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

UPLOAD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    NOTES: NOTE_SCHEMA,
    DIAGNOSES: DIAGNOSIS_SCHEMA,
    DICTIONARY: DICTIONARY_SCHEMA,
    RUNS: RUN_SCHEMA,
    SCORES: SCORE_SCHEMA,
    UPLOADS: UPLOAD_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a project folder."""
    return posixpath.join(folder, f"{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has finished writing to ``path``."""
    return exists(spark, posixpath.join(path, "_SUCCESS"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, ignoring case, and cast them.

    Values that can't be cast become null.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            raise ValueError(f"missing column {field.name!r}; have {df.columns}")
        column = df[source]
        if df.schema[source].dataType != field.dataType:
            column = column.try_cast(field.dataType)
        cols.append(column.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its fixed schema."""
    df = spark.read.parquet(table_path(folder, name))
    return conform(df, SCHEMAS[name]) if name in SCHEMAS else df


def notes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, NOTES)


def diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DIAGNOSES)


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DICTIONARY)


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUNS)


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORES)


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, UPLOADS)


def register_views(notes: DataFrame, diagnoses: DataFrame, dictionary: DataFrame,
                   drop_errors: bool = True) -> None:
    """Name the three sources as temporary views for SQL users.

    ``noteevents`` holds discharge summaries only (exact category) and, with
    ``drop_errors``, only notes whose error flag is null.
    """
    view = notes.where(F.col("category") == F.lit("Discharge summary"))
    if drop_errors:
        view = view.where(F.col("iserror").isNull())
    view.createOrReplaceTempView(NOTES)
    diagnoses.createOrReplaceTempView(DIAGNOSES)
    dictionary.createOrReplaceTempView(DICTIONARY)


def describe_table(df: DataFrame) -> DataFrame:
    """Column names and Spark SQL types of ``df``, one row per column, in order."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")
