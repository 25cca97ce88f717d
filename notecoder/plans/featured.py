"""The featured table and the feature vectors built from it.

The featured table has one row per discharge summary (full text, no cut):
its cleaned text, the eight sections with presence flags, character and word
counts, the diagnosis-focused weighted text, one ``ICD9_<code>`` flag per top
code of its admission and the admission's total diagnosis count.  Admission
facts come from a single aggregation of the diagnosis table by admission, so
the notes are joined once and never shuffled with their codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.functions import text as tx
from notecoder.functions.vectors import vector_entries
from notecoder.operators import cohort
from notecoder.operators import features as fx
from notecoder.operators.joins import spread_for_cpu
from notecoder.plans import text as txt
from notecoder.plans.labelled import TOP_CODES_CTE
from notecoder.session import work_folder
from notecoder.sources import tables

FLAG_PREFIX = "ICD9_"

# Per discharge summary and top code with a title: whether the title occurs in the cleaned text.
CODE_MENTION_FLAGS_SQL = f"""
WITH {txt.CLEAN_CTE}, {TOP_CODES_CTE},
titled AS (SELECT t.icd9_code, d.long_title FROM top t JOIN d_icd_diagnoses d ON d.icd9_code = t.icd9_code)
SELECT c.row_id, ti.icd9_code,
       (CASE WHEN contains(lower(c.c), lower(ti.long_title)) THEN 1 ELSE 0 END)::INTEGER AS mentioned
FROM clean c CROSS JOIN titled ti
"""


def admission_facts(diagnoses: DataFrame, codes: list[str]) -> DataFrame:
    """Per admission: the total non-null code count and which of ``codes`` it has."""
    top = F.when(F.col("icd9_code").isin(codes), F.col("icd9_code"))
    facts = diagnoses.groupBy(*cohort.ADMISSION).agg(
        F.count("icd9_code").alias("diagnosis_count"), F.collect_set(top).alias("_top"))
    return facts


def featured_dataset(notes: DataFrame, diagnoses: DataFrame, codes: list[str]) -> DataFrame:
    """Discharge summaries with text features, top-code flags and diagnosis counts."""
    base = spread_for_cpu(cohort.filter_category(notes).select(
        "row_id", *cohort.ADMISSION, "chartdate", "text"), "row_id")
    base = base.withColumn("text", tx.or_empty("text"))
    feats = txt.with_weighted_text(txt.with_section_flags(txt.with_sections(txt.with_clean_text(base))))
    joined = feats.drop("text").join(admission_facts(diagnoses, codes), cohort.ADMISSION, "left")
    flags = {f"{FLAG_PREFIX}{c}": F.coalesce(F.array_contains("_top", F.lit(c)), F.lit(False)).cast("int")
             for c in codes}
    return (joined.withColumns(flags)
            .withColumn("diagnosis_count", F.coalesce("diagnosis_count", F.lit(0)).cast("bigint"))
            .drop("_top"))


def write_featured(df: DataFrame, path: str) -> DataFrame:
    """Write the featured table as Parquet and read it back.

    Rows keep the scan's partitioning, so the wide text columns are written
    where they were computed, without another shuffle."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def featured_job_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    notes, diagnoses = tables.notes(spark, source_dir), tables.diagnoses(spark, source_dir)
    return featured_dataset(notes, diagnoses, cohort.top_code_list(diagnoses))


def section_term_counts(df: DataFrame, num_features: int = fx.SECTION_FEATURES) -> DataFrame:
    """Long form of one hashed term vector per section: ``row_id, section,
    feature, count``, the non-zero entries of the vectors that
    ``features.section_vectors`` builds with ``HashingTF``."""
    vectors = fx.section_vectors(df.select("row_id", *[f"section_{s}" for s in txt.SECTION_NAMES]),
                                 num_features)
    entries = F.array(*[F.struct(F.lit(s).alias("section"), vector_entries(f"tf_{s}").alias("e"))
                        for s in txt.SECTION_NAMES])
    per_section = vectors.select("row_id", F.explode(entries).alias("s"))
    return per_section.select("row_id", F.col("s.section").alias("section"),
                              F.explode("s.e").alias("x")).select(
        "row_id", "section", F.col("x.index").cast("int").alias("feature"),
        F.col("x.value").cast("long").alias("count"))


def assembled_entries(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Non-zero entries of an assembled ``features`` vector in long form."""
    return (df.select(key, F.explode(vector_entries("features")).alias("e"))
            .select(key, F.col("e.index").alias("feature"), F.col("e.value").alias("value")))


def code_mentions(df: DataFrame, titled: list[tuple[str, str]],
                  column: str = "summary_snippet_clean") -> DataFrame:
    """``row_id, icd9_code, mentioned`` for each note and ``(code, title)`` pair:
    1 when the title occurs in the note's text, ignoring case.

    The few titles travel as literals and are tested inside each row, so the
    text is read once per note and never repeated per code.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(t).alias("title")) for c, t in titled])
    lowered = df.select("row_id", F.lower(F.col(column)).alias("_lowered"))
    flags = F.transform(entries, lambda e: F.struct(
        e["code"].alias("icd9_code"),
        F.col("_lowered").contains(F.lower(e["title"])).cast("int").alias("mentioned")))
    return lowered.select("row_id", F.explode(flags).alias("f")).select("row_id", "f.icd9_code", "f.mentioned")


# ------------------------------------------------------------------ jobs

def build_featured_dataset_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the featured table; returns the written rows."""
    return write_featured(featured_job_frame(spark, source_dir), work_folder(spark, "featured"))


def section_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    notes = txt.with_sections(txt.with_clean_text(txt.discharge_text(tables.notes(spark, source_dir))))
    return section_term_counts(notes)


def assemble_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All feature groups of every discharge summary in one vector, in long form.

    Dictionary mentions use the top codes' titles.  The IDF and scaler stages
    are fitted on all notes here; training jobs fit them on training rows.
    """
    notes, diagnoses = tables.notes(spark, source_dir), tables.diagnoses(spark, source_dir)
    described = cohort.describe_codes(cohort.top_codes(diagnoses), tables.dictionary(spark, source_dir))
    titles = [r.long_title for r in described.orderBy("icd9_code").collect()]
    featured = featured_dataset(notes, diagnoses, [])
    assembled, _ = fx.assemble(featured, titles, {g: True for g in fx.GROUPS})
    return assembled_entries(assembled)


def code_mention_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which top codes' dictionary titles each discharge summary names."""
    diagnoses = tables.diagnoses(spark, source_dir)
    described = cohort.describe_codes(cohort.top_codes(diagnoses), tables.dictionary(spark, source_dir))
    titled = [(r.icd9_code, r.long_title) for r in
              described.where(F.col("long_title").isNotNull()).orderBy("icd9_code").collect()]
    notes = txt.with_clean_text(txt.discharge_text(tables.notes(spark, source_dir)))
    return code_mentions(notes, titled)
