"""Stage raw source tables into typed, validated working tables.

Each source is read by column name (ignoring case and extra columns), cast
to its fixed schema with codes kept as text, and split into accepted rows and
a quarantine of rows missing a required value, with the reason.  Counts are
read back from the written tables, so every number reflects what was stored.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notecoder.session import work_folder
from notecoder.sources.tables import DIAGNOSES, DICTIONARY, NOTES, SCHEMAS, conform, exists

REQUIRED = {
    NOTES: ["row_id", "subject_id", "category"],
    DIAGNOSES: ["row_id", "subject_id", "hadm_id"],
    DICTIONARY: ["row_id", "icd9_code"],
}


def missing_reason(columns: list[str]):
    """``'missing a, b'`` for the required columns that are null, else null."""
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.when(missing != "", F.concat(F.lit("missing "), missing))


def malformed_reason(df: DataFrame, schema: T.StructType):
    """``'malformed a, b'`` for columns whose value is lost when cast, else null."""
    by_lower = {c.lower(): c for c in df.columns}
    lost = [F.when(df[c].isNotNull() & df[c].try_cast(f.dataType).isNull(), F.lit(f.name))
            for f in schema.fields if (c := by_lower.get(f.name.lower())) and df.schema[c].dataType != f.dataType]
    names = F.concat_ws(", ", *lost)
    return F.when(names != "", F.concat(F.lit("malformed "), names))


def stage_table(df: DataFrame, name: str, out_dir: str) -> dict[str, int]:
    """Write accepted rows to ``out_dir/<name>`` and rejects to
    ``out_dir/quarantine/<name>``, both overwriting; return the row counts.

    The source, which may be a large compressed file, is read once."""
    spark = df.sparkSession
    typed = conform(df.withColumn("_malformed", malformed_reason(df, SCHEMAS[name])),
                    T.StructType([*SCHEMAS[name].fields, T.StructField("_malformed", T.StringType())]))
    reason = F.concat_ws("; ", "_malformed", missing_reason(REQUIRED[name]))
    typed = typed.withColumn("_reason", F.when(reason != "", reason)).drop("_malformed")
    read_path = work_folder(spark, "staging")
    typed.write.parquet(read_path)
    typed = spark.read.schema(typed.schema).parquet(read_path)
    accepted_path = posixpath.join(out_dir, name)
    rejected_path = posixpath.join(out_dir, "quarantine", name)
    typed.where(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(accepted_path)
    (typed.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("overwrite").parquet(rejected_path))
    written = spark.read.parquet(accepted_path).count()
    rejected = spark.read.parquet(rejected_path).count()
    return {"rows_read": typed.count(), "rows_written": written, "rows_rejected": rejected}


def stage_sources(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Stage every source and return one row of counts per table."""
    rows = []
    for name, df in sources.items():
        counts = stage_table(df, name, out_dir)
        rows.append((name, counts["rows_read"], counts["rows_written"], counts["rows_rejected"]))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")


RAW_FILES = {NOTES: "NOTEEVENTS.csv", DIAGNOSES: "DIAGNOSES_ICD.csv", DICTIONARY: "D_ICD_DIAGNOSES.csv"}


def raw_file(spark: SparkSession, raw_dir: str, file_name: str) -> str:
    """The path of a CSV original: the extracted file where there is one, else the gzip file."""
    path = posixpath.join(raw_dir, file_name)
    return path if file_name.endswith(".gz") or exists(spark, path) else f"{path}.gz"


def stage_raw(spark: SparkSession, raw_dir: str, out_dir: str, partitions: int | None = None,
              files: dict[str, str] | None = None) -> DataFrame:
    """Turn the CSV originals, compressed or extracted, into typed Parquet working tables.

    A gzip file is read by a single task, so each source is repartitioned
    before the typed write; later jobs then read many Parquet splits.
    """
    from notecoder.sources.csv_io import read_diagnoses, read_dictionary, read_notes

    readers = {NOTES: read_notes, DIAGNOSES: read_diagnoses, DICTIONARY: read_dictionary}
    parts = partitions or spark.sparkContext.defaultParallelism
    sources = {}
    for name, file_name in (files or RAW_FILES).items():
        df = readers[name](spark, raw_file(spark, raw_dir, file_name))
        sources[name] = df.repartition(parts, "row_id") if name != DICTIONARY else df
    return stage_sources(spark, sources, out_dir)
