"""Readers, writers, views and small label helpers."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from notecoder.operators import evaluation as ev
from notecoder.operators import labels as lb
from notecoder.plans import labelled
from notecoder.sources import csv_io, staging, tables


def test_gzip_csv_round_trip_through_staging(spark, sf0001):
    raw = tempfile.mkdtemp(prefix="raw-")
    originals = {tables.NOTES: tables.notes(spark, sf0001),
                 tables.DIAGNOSES: tables.diagnoses(spark, sf0001),
                 tables.DICTIONARY: tables.dictionary(spark, sf0001)}
    files = {}
    # Spark writes each source as a folder of gzip part files named like the originals.
    for name, df in originals.items():
        folder = f"{name}.csv.gz"
        df.write.options(**csv_io.WRITE_OPTIONS).option("compression", "gzip").csv(os.path.join(raw, folder))
        files[name] = folder
    out = tempfile.mkdtemp(prefix="staged-")
    counts = {r.table_name: r for r in staging.stage_raw(spark, raw, out, 4, files).collect()}
    for name, df in originals.items():
        staged = spark.read.parquet(os.path.join(out, name))
        assert counts[name].rows_written + counts[name].rows_rejected == df.count()
        accepted = df.where(staging.missing_reason(staging.REQUIRED[name]).isNull())
        want = accepted.select(*staged.columns)
        if name == tables.NOTES:
            # CSV has no distinction between an empty and a missing text.
            want = want.withColumn("text", F.when(F.col("text") == "", None).otherwise(F.col("text")))
            staged = staged.withColumn("text", F.when(F.col("text") == "", None).otherwise(F.col("text")))
        assert staged.exceptAll(want).count() == 0 and want.exceptAll(staged).count() == 0


def test_csv_is_read_by_many_tasks_and_keeps_every_value(spark, tmp_path):
    # Made-up fields with everything that needs quotes, over many small byte ranges.
    rng = random.Random(9)
    pieces = ["a", " ", '"', '""', ",", "\n", "\r\n", "\r", "\\", "é", "0389", "x" * 50]
    rows = [[str(k), *("".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(2)), rng.choice([None, "", "v "])]
            for k in range(3000)]
    rows[1500][1] = "long \n" * 5000

    def field(value: str | None) -> str:
        if value is None:
            return ""
        return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set(',"\r\n') else value

    for name, order in (("a.csv", [0, 1, 2, 3]), ("b.csv", [3, 2, 1, 0])):
        part = rows[:2000] if name == "a.csv" else rows[2000:]
        lines = [",".join(["ID", "ONE", "TWO", "THREE"][k] for k in order)] + [",".join(field(r[k]) for k in order) for r in part]
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = csv_io.read_csv_strings(spark, str(tmp_path)).select("ID", "ONE", "TWO", "THREE")
        assert sorted(map(list, found.collect()), key=lambda r: int(r[0])) == rows
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_labelled_dataset_from_gzip_originals(spark, sf0001, tmp_path):
    for name, file_name in staging.RAW_FILES.items():
        tables.read_table(spark, sf0001, name).write.options(**csv_io.WRITE_OPTIONS).option("compression", "gzip").csv(
            str(tmp_path / f"{file_name}.gz"))
    found = labelled.labelled_from_csv(spark, str(tmp_path), str(tmp_path / "out"))
    want = labelled.labelled_dataset(spark, sf0001).select(*found.columns)
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0
    held, main = (csv_io.read_csv_strings(spark, str(tmp_path / "out" / part)) for part in ("holdout", "main"))
    assert held.count() == 20 and main.count() == want.count() - 20
    last = {r["sample_id"] for r in want.orderBy("subject_id", "hadm_id", "sample_id").collect()[-20:]}
    assert {r["sample_id"] for r in held.collect()} == last


@pytest.mark.parametrize("scale", [1.0, 1e-4, 1e-12])
def test_approximate_auc_is_near_the_exact_one(spark, scale):
    rng = random.Random(3)
    rows = [("r", k, code, round(rng.random(), 2) * scale * (1 + y * (code == "a")), y)
            for k in range(4000) for code in "ab" for y in [int(rng.random() < 0.2)]] + [("r", 1, "c", 0.5, 1)]
    cells = spark.createDataFrame(rows, "run_id string, hadm_id long, code string, score double, y int")
    exact = {r["code"]: r["auc"] for r in ev.roc_auc(cells).collect()}
    found = {r["code"]: r["auc"] for r in ev.approx_roc_auc(cells).collect()}
    assert set(found) == {"a", "b"} and all(abs(found[c] - exact[c]) < 0.01 for c in found)


def test_views_and_description(spark, sf0001):
    notes = tables.notes(spark, sf0001)
    tables.register_views(notes, tables.diagnoses(spark, sf0001), tables.dictionary(spark, sf0001))
    got = spark.sql("SELECT count(*) FROM noteevents").first()[0]
    want = notes.where("category = 'Discharge summary' AND iserror IS NULL").count()
    assert got == want
    described = tables.describe_table(tables.diagnoses(spark, sf0001)).orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in described] == [
        ("row_id", "bigint"), ("subject_id", "bigint"), ("hadm_id", "bigint"), ("seq_num", "int"),
        ("icd9_code", "string")]


def test_label_column_helpers(spark):
    df = spark.createDataFrame([(1, 0, 1, "a")], "sample_id int, ICD9_4019 int, ICD9_0389 int, text_labels string")
    assert lb.select_label_columns(df) == ["ICD9_4019", "ICD9_0389"]
    assert lb.drop_label_columns(df).columns == ["sample_id"]


def test_compare_predictions_gives_cells(spark):
    preds = spark.createDataFrame([("s1", [0.9, 0.2]), ("s2", [0.5, 0.7])],
                                  "sample_id string, raw_probabilities array<double>")
    labelled = spark.createDataFrame([("s1", "4019, 4019"), ("s2", "0389"), ("s3", "4019")],
                                     "sample_id string, icd9_codes string")
    cells = ev.compare_predictions(preds, labelled, ["4019", "0389"])
    got = sorted((r.hadm_id, r.code, r.y, r.pred) for r in cells.collect())
    assert got == [("s1", "0389", 0, 0), ("s1", "4019", 1, 1), ("s2", "0389", 1, 1), ("s2", "4019", 0, 0)]


def test_malformed_values_go_to_quarantine(spark, tmp_path):
    schema = "row_id string, subject_id string, hadm_id string, seq_num string, icd9_code string"
    raw = spark.createDataFrame([("1", "2", "3", "1", "0466"), ("x1", "2", "3", "1", "0466")], schema)
    counts = staging.stage_table(raw, tables.DIAGNOSES, str(tmp_path))
    assert (counts["rows_written"], counts["rows_rejected"]) == (1, 1)
    rejected = spark.read.parquet(str(tmp_path / "quarantine" / tables.DIAGNOSES)).first()
    assert rejected["reason"] == "malformed row_id; missing row_id"
