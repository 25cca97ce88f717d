"""Jobs that build the labelled dataset and its cohort building blocks.

Each ``*_job(spark, source_dir)`` reads the project tables from
``source_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results as DuckDB SQL over views named like the tables; the test suite
compares the two.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.operators import cohort
from notecoder.session import source_folder, work_folder
from notecoder.sources import csv_io, staging, tables
from notecoder.sources.csv_io import write_dataset

# ------------------------------------------------------------------ SQL

TOP_CODES_CTE = """top AS (
    SELECT icd9_code, count(*)::BIGINT AS n
    FROM diagnoses_icd WHERE icd9_code IS NOT NULL
    GROUP BY icd9_code ORDER BY n DESC, icd9_code LIMIT 20)"""

CODE_FREQUENCY_SQL = """
SELECT icd9_code, count(*)::BIGINT AS n FROM diagnoses_icd GROUP BY icd9_code
"""

TOP_CODES_SQL = f"""
WITH {TOP_CODES_CTE}
SELECT (row_number() OVER (ORDER BY n DESC, icd9_code))::INTEGER AS rank, icd9_code, n FROM top
"""

RANKED_CODE_REPORT_SQL = f"""
WITH {TOP_CODES_CTE}
SELECT (row_number() OVER (ORDER BY t.n DESC, t.icd9_code))::INTEGER AS rank,
       t.icd9_code, t.n, d.short_title, d.long_title
FROM top t LEFT JOIN d_icd_diagnoses d ON d.icd9_code = t.icd9_code
"""

DISCHARGE_SUMMARIES_SQL = """
SELECT row_id, subject_id, hadm_id, iserror, text
FROM noteevents WHERE category = 'Discharge summary'
"""

ERROR_FREE_NOTES_SQL = """
SELECT row_id, subject_id, hadm_id, text
FROM noteevents WHERE category = 'Discharge summary' AND iserror IS NULL
"""

NOTE_SNIPPETS_SQL = """
SELECT row_id, substring(text, 1, 5000) AS summary_snippet,
       length(substring(text, 1, 5000))::INTEGER AS snippet_chars
FROM noteevents WHERE category = 'Discharge summary'
"""

NOTE_DIAGNOSIS_PAIRS_SQL = """
SELECT n.row_id AS note_row_id, d.row_id AS diagnosis_row_id, n.subject_id, n.hadm_id,
       d.seq_num, d.icd9_code
FROM noteevents n JOIN diagnoses_icd d ON n.subject_id = d.subject_id AND n.hadm_id = d.hadm_id
WHERE n.category = 'Discharge summary'
"""

RESTRICT_TO_TOP_CODES_SQL = f"""
WITH {TOP_CODES_CTE}
SELECT row_id, subject_id, hadm_id, seq_num, icd9_code
FROM diagnoses_icd WHERE icd9_code IN (SELECT icd9_code FROM top)
"""

ATTACH_TITLES_SQL = """
SELECT d.row_id, d.hadm_id, d.icd9_code, t.long_title
FROM diagnoses_icd d JOIN d_icd_diagnoses t ON t.icd9_code = d.icd9_code
"""


def _labelled_select(pairs_filter: str, note_filter: str = "", dedupe: bool = False) -> str:
    """SQL for a labelled table: notes paired with titled diagnosis rows."""
    pairs = f"""
    SELECT n.subject_id, n.hadm_id, n.summary_snippet, d.row_id AS diag_row,
           d.seq_num, d.icd9_code, t.long_title
    FROM notes n
    JOIN diagnoses_icd d ON n.subject_id = d.subject_id AND n.hadm_id = d.hadm_id
    JOIN d_icd_diagnoses t ON t.icd9_code = d.icd9_code
    WHERE TRUE {pairs_filter}"""
    if dedupe:
        pairs = f"SELECT DISTINCT * FROM ({pairs})"
    return f"""notes AS (
    SELECT subject_id, hadm_id, substring(text, 1, 5000) AS summary_snippet
    FROM noteevents WHERE category = 'Discharge summary' {note_filter}),
pairs AS ({pairs})
SELECT subject_id, hadm_id, summary_snippet,
       string_agg(icd9_code, ', ' ORDER BY seq_num NULLS FIRST, icd9_code) AS icd9_codes,
       string_agg(long_title, '; ' ORDER BY seq_num NULLS FIRST, icd9_code) AS diagnoses,
       count(*)::BIGINT AS code_count,
       md5(concat_ws(':', subject_id, hadm_id, summary_snippet)) AS sample_id
FROM pairs GROUP BY subject_id, hadm_id, summary_snippet"""


TOP_FILTER = "AND d.icd9_code IN (SELECT icd9_code FROM top)"

LABELLED_CTE = f"""{TOP_CODES_CTE},
labelled AS (WITH {_labelled_select(TOP_FILTER)})"""

LABELLED_DATASET_SQL = f"WITH {TOP_CODES_CTE}, {_labelled_select(TOP_FILTER)}"

LABELLED_DEDUPED_SQL = f"WITH {TOP_CODES_CTE}, {_labelled_select(TOP_FILTER, dedupe=True)}"

LABELLED_ERROR_FREE_SQL = (f"WITH {TOP_CODES_CTE}, "
                           f"{_labelled_select(TOP_FILTER, note_filter='AND iserror IS NULL')}")

COLLAPSE_LABELS_SQL = f"""
WITH collapsed AS (WITH {_labelled_select('')})
SELECT subject_id, hadm_id, summary_snippet, icd9_codes, diagnoses, code_count FROM collapsed
"""

LABELLED_ALL_CODES_SQL = """
WITH pairs AS (
    SELECT n.subject_id, n.hadm_id, n.text, d.seq_num, d.icd9_code, t.long_title
    FROM noteevents n
    JOIN diagnoses_icd d ON n.subject_id = d.subject_id AND n.hadm_id = d.hadm_id
    JOIN d_icd_diagnoses t ON t.icd9_code = d.icd9_code
    WHERE n.category = 'Discharge summary')
SELECT subject_id, hadm_id, substring(text, 1, 4000) AS summary_snippet,
       string_agg(icd9_code, ', ' ORDER BY seq_num NULLS FIRST, icd9_code) AS icd9_codes,
       string_agg(long_title, '; ' ORDER BY seq_num NULLS FIRST, icd9_code) AS diagnoses
FROM pairs GROUP BY subject_id, hadm_id, text
"""

DIAGNOSIS_COUNT_SQL = """
SELECT subject_id, hadm_id, count(icd9_code)::BIGINT AS diagnosis_count
FROM diagnoses_icd GROUP BY subject_id, hadm_id
"""

CAP_LABELLED_ROWS_SQL = f"""
WITH {LABELLED_CTE}
SELECT sample_id, subject_id, hadm_id, icd9_codes, code_count FROM labelled
ORDER BY subject_id, hadm_id, sample_id LIMIT 50000
"""

HOLDOUT_TAIL_SQL = f"""
WITH {LABELLED_CTE},
ranked AS (SELECT sample_id, subject_id, hadm_id,
                  row_number() OVER (ORDER BY subject_id DESC, hadm_id DESC, sample_id DESC) AS back
           FROM labelled)
SELECT sample_id, subject_id, hadm_id, CASE WHEN back <= 20 THEN 'holdout' ELSE 'main' END AS part
FROM ranked
"""

PAIR_CODES_WITH_TITLES_SQL = f"""
WITH {LABELLED_CTE},
lists AS (SELECT sample_id, string_split(icd9_codes, ', ') AS c, string_split(diagnoses, '; ') AS t
          FROM labelled),
positions AS (SELECT sample_id, c, t, unnest(range(greatest(len(c), len(t)))) AS pos FROM lists)
SELECT sample_id, pos::INTEGER AS pos,
       coalesce(c[pos + 1], 'No corresponding ICD9') AS icd9_code,
       coalesce(t[pos + 1], 'No corresponding diagnosis') AS title
FROM positions
"""

TOP_CODE_FLAGS_SQL = f"""
WITH {TOP_CODES_CTE}
SELECT n.row_id, t.icd9_code,
       CASE WHEN EXISTS (SELECT 1 FROM diagnoses_icd d
                         WHERE d.subject_id = n.subject_id AND d.hadm_id = n.hadm_id
                           AND d.icd9_code = t.icd9_code) THEN 1 ELSE 0 END AS flag
FROM noteevents n CROSS JOIN top t
WHERE n.category = 'Discharge summary'
"""


# ------------------------------------------------------------------ jobs

def _inputs(spark: SparkSession, source_dir: str):
    return (tables.notes(spark, source_dir), tables.diagnoses(spark, source_dir),
            tables.dictionary(spark, source_dir))


def code_frequency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.code_frequency(tables.diagnoses(spark, source_dir))


def top_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.top_codes(tables.diagnoses(spark, source_dir))


def ranked_code_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.ranked_code_report(tables.diagnoses(spark, source_dir),
                                     tables.dictionary(spark, source_dir))


def discharge_summaries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.filter_category(tables.notes(spark, source_dir)).select(
        "row_id", "subject_id", "hadm_id", "iserror", "text")


def error_free_notes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    notes = cohort.filter_category(tables.notes(spark, source_dir))
    return cohort.drop_error_notes(notes).select("row_id", "subject_id", "hadm_id", "text")


def note_snippets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    notes = cohort.snippet(cohort.filter_category(tables.notes(spark, source_dir)))
    return notes.select("row_id", "summary_snippet",
                        F.length("summary_snippet").cast("int").alias("snippet_chars"))


def note_diagnosis_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.note_diagnosis_pairs(tables.notes(spark, source_dir),
                                       tables.diagnoses(spark, source_dir))


def restrict_to_top_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    diagnoses = tables.diagnoses(spark, source_dir)
    return cohort.restrict_to_codes(diagnoses, cohort.top_codes(diagnoses)).select(
        "row_id", "subject_id", "hadm_id", "seq_num", "icd9_code")


def attach_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    diagnoses = tables.diagnoses(spark, source_dir).select("row_id", "hadm_id", "icd9_code")
    return cohort.attach_titles(diagnoses, tables.dictionary(spark, source_dir)).select(
        "row_id", "hadm_id", "icd9_code", "long_title")


def collapse_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.collapse_labels(*_inputs(spark, source_dir))


def labelled_dataset(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The labelled dataset as a lazy plan (no export)."""
    return cohort.build_labelled(*_inputs(spark, source_dir), **options)


def export_labelled(labelled: DataFrame, out_dir: str, holdout_rows: int = 20) -> dict[str, str]:
    """Write the labelled table as a headed CSV, overwriting, and split it into a
    main file and a hold-out file of the last rows by the order key."""
    paths = {name: posixpath.join(out_dir, name) for name in ("labelled", "main", "holdout")}
    write_dataset(labelled, paths["labelled"])
    parts = cohort.holdout_tail(labelled, holdout_rows)
    write_dataset(parts.where(F.col("part") == "main").drop("part"), paths["main"])
    write_dataset(parts.where(F.col("part") == "holdout").drop("part"), paths["holdout"])
    return paths


def _materialized(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and read it back, so
    later exports and the caller reuse one computation and lineage is cut."""
    path = work_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_labelled_dataset_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: the labelled dataset, exported as CSV with a hold-out file."""
    labelled = _materialized(spark, labelled_dataset(spark, source_dir), "labelled")
    export_labelled(labelled, source_folder(spark, "labelled-export", source_dir))
    return labelled.select("subject_id", "hadm_id", "summary_snippet", "icd9_codes",
                           "diagnoses", "code_count", "sample_id")


def labelled_from_csv(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """The labelled dataset from the CSV originals in ``raw_dir``, extracted or gzipped.

    Writes all rows but the last 20 to ``out_dir/main`` and those to ``out_dir/holdout``, as
    CSV with a header.
    """
    notes, diagnoses, dictionary = (
        read(spark, staging.raw_file(spark, raw_dir, staging.RAW_FILES[name])) for read, name in (
            (csv_io.read_notes, tables.NOTES), (csv_io.read_diagnoses, tables.DIAGNOSES),
            (csv_io.read_dictionary, tables.DICTIONARY)))
    # The diagnoses are read several times; the notes, which are large, only once.
    diagnoses = _materialized(spark, diagnoses, "csv-diagnoses")
    labelled = _materialized(spark, cohort.build_labelled(notes, diagnoses, dictionary), "labelled")
    export_labelled(labelled, out_dir)
    return labelled.select("subject_id", "hadm_id", "summary_snippet", "icd9_codes",
                           "diagnoses", "code_count", "sample_id")


def build_labelled_deduped_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_dataset(spark, source_dir, dedupe=True)


def build_labelled_error_free_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_dataset(spark, source_dir, drop_errors=True)


def build_labelled_all_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.build_labelled_all_codes(*_inputs(spark, source_dir))


CODE_COOCCURRENCE_SQL = """
WITH held AS (SELECT DISTINCT hadm_id, icd9_code FROM diagnoses_icd
              WHERE hadm_id IS NOT NULL AND icd9_code IS NOT NULL),
single AS (SELECT icd9_code, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.icd9_code AS code_a, b.icd9_code AS code_b, count(*) AS admissions_both
          FROM held a JOIN held b ON a.hadm_id = b.hadm_id AND a.icd9_code < b.icd9_code GROUP BY 1, 2)
SELECT code_a, code_b, a.n AS admissions_a, b.n AS admissions_b, admissions_both,
       admissions_both * (SELECT count(DISTINCT hadm_id) FROM held) / (a.n * b.n)::DOUBLE AS lift
FROM pairs JOIN single a ON a.icd9_code = code_a JOIN single b ON b.icd9_code = code_b
"""


def code_cooccurrence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which codes admissions have together, over all codes."""
    return cohort.code_cooccurrence(tables.diagnoses(spark, source_dir))


def diagnosis_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.diagnosis_count(tables.diagnoses(spark, source_dir))


def cap_labelled_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = labelled_dataset(spark, source_dir).select(
        "sample_id", "subject_id", "hadm_id", "icd9_codes", "code_count")
    return cohort.cap_rows(labelled, 50000)


def holdout_tail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all labelled rows but the last 20 to ``main`` and those to ``holdout``, as CSV.

    The files hold whole rows and are overwritten by each run over the same source.
    """
    out_dir = source_folder(spark, "holdout-export", source_dir)
    labelled = labelled_dataset(spark, source_dir)
    path = posixpath.join(out_dir, "labelled")
    labelled.write.mode("overwrite").parquet(path)
    parts = cohort.holdout_tail(spark.read.parquet(path), 20)
    write_dataset(parts.where(F.col("part") == "main").drop("part"), posixpath.join(out_dir, "main"))
    write_dataset(parts.where(F.col("part") == "holdout").drop("part"),
                  posixpath.join(out_dir, "holdout"))
    return parts.select("sample_id", "subject_id", "hadm_id", "part")


def pair_codes_with_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.pair_codes_with_titles(labelled_dataset(spark, source_dir))


def top_code_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    notes, diagnoses, _ = _inputs(spark, source_dir)
    return cohort.top_code_flags(notes, diagnoses, cohort.top_code_list(diagnoses))
