"""Featured table, hashed section counts, assembled vectors and subword jobs,
each checked against an independent computation of the same thing."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from notecoder.functions import text as tx
from notecoder.functions.vectors import vector_entries
from notecoder.operators import cohort, features
from notecoder.plans import featured, labelled, text
from notecoder.sources import tables


def test_featured_flags_match_long_form(spark, sf0001):
    notes, diagnoses = tables.notes(spark, sf0001), tables.diagnoses(spark, sf0001)
    codes = cohort.top_code_list(diagnoses)
    wide = featured.featured_dataset(notes, diagnoses, codes)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("icd9_code"), F.col(f"ICD9_{c}").alias("flag"))
                                for c in codes]))
    long = wide.select("row_id", stack.alias("s")).select("row_id", "s.icd9_code", "s.flag")
    expected = labelled.top_code_flags_job(spark, sf0001)
    assert long.exceptAll(expected).count() == 0 and expected.exceptAll(long).count() == 0
    counts = wide.join(labelled.diagnosis_count_job(spark, sf0001).withColumnRenamed(
        "diagnosis_count", "want"), cohort.ADMISSION, "left")
    assert counts.where(F.col("diagnosis_count") != F.coalesce("want", F.lit(0))).count() == 0


def test_section_tokens_name_their_section(spark):
    # A made-up note.
    note = spark.createDataFrame([(1, "Chief Complaint: Chest pain\nDischarge Diagnosis: Gout")], "row_id long, text string")
    featured_note = text.with_weighted_text(text.with_section_flags(text.with_sections(text.with_clean_text(note))))
    row = features.with_model_tokens(featured_note, ["Gout"]).first()
    assert row["section_tokens"] == ["CHIEF_COMPLAINT:chest", "CHIEF_COMPLAINT:pain", "DISCHARGE_DIAGNOSIS:gout"]


def test_section_counts_are_hashing_tf_entries(spark, sf0001):
    notes = text.with_sections(text.with_clean_text(text.discharge_text(tables.notes(spark, sf0001))))
    long = featured.section_term_counts(notes, 1 << 10)
    section = "DISCHARGE_DIAGNOSIS"
    tf = HashingTF(inputCol="tok", outputCol="v", numFeatures=1 << 10).transform(
        notes.select("row_id", tx.terms(f"section_{section}").alias("tok")))
    entries = tf.select("row_id", F.explode(vector_entries("v")).alias("e")).select(
        "row_id", F.col("e.index").alias("feature"), F.col("e.value").cast("long").alias("count"))
    mine = long.where(F.col("section") == section).select("row_id", "feature", "count")
    assert mine.exceptAll(entries).count() == 0 and entries.exceptAll(mine).count() == 0


def test_assembled_entries_are_sparse(spark, sf0001):
    entries = featured.assemble_features_job(spark, sf0001)
    assert entries.where(F.col("value") == 0.0).count() == 0
    assert entries.groupBy("row_id", "feature").count().where("count > 1").count() == 0


def test_fitted_stages_share_the_text_work(spark, sf0001, capsys):
    notes, diagnoses = tables.notes(spark, sf0001), tables.diagnoses(spark, sf0001)
    assembled, _ = features.assemble(featured.featured_dataset(notes, diagnoses, []), ["Fever"], {g: True for g in features.GROUPS})
    assembled.explain(True)
    assert "regexp" not in capsys.readouterr().out.lower()
