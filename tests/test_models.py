"""Per-code classifiers: shapes, label truth, persistence and decoding."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from notecoder.plans import modeling


@pytest.fixture(scope="module")
def trained(spark, sf001):
    data = modeling.training_data(spark, sf001)
    model, scored = modeling.fit_best(data, candidates=(modeling.CANDIDATES[0],))
    return data, model, scored


def _auc(pos, neg):
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_validation_rows_and_quality(trained):
    data, model, scored = trained
    rows = modeling._validation_output(scored, model).collect()
    n_valid = data.featured.where(F.col("split") == "validation").count()
    assert len(rows) == n_valid * len(model.vocabulary)
    assert all(0.0 <= r.probability <= 1.0 and r.y in (0, 1) for r in rows)
    aucs = []
    for code in model.vocabulary:
        pos = [r.probability for r in rows if r.code == code and r.y == 1]
        neg = [r.probability for r in rows if r.code == code and r.y == 0]
        if pos and neg:
            aucs.append(_auc(pos, neg))
    assert sum(aucs) / len(aucs) >= 0.7


def test_folder_is_coded_at_its_threshold(spark, trained, tmp_path):
    _, model, _ = trained
    notes = tmp_path / "notes"
    notes.mkdir()
    # Made-up notes: the same text with and without reference codes, and an empty file.
    text = f"Discharge Diagnosis: {model.titles[0]}"
    for name, content in {"a.txt": text, "b.txt": f"{text}\n{'-' * 20}\r\n4019 --> x", "c.txt": ""}.items():
        (notes / name).write_text(content, newline="")
    rows = {r["file_name"]: r for r in modeling.code_note_folder(
        spark, str(notes), model, str(tmp_path / "out"), threshold=0.1).collect()}
    assert set(rows) == {"a.txt", "b.txt", "c.txt"}
    assert rows["a.txt"]["raw_probabilities"] == rows["b.txt"]["raw_probabilities"]
    for r in rows.values():
        chosen = [i for i, p in enumerate(r["raw_probabilities"]) if p > 0.1]
        assert r["predicted_icd9_codes"] == [model.vocabulary[i] for i in chosen]
        assert r["predicted_descriptions"] == [model.titles[i] for i in chosen]


def test_candidates_do_not_depend_on_rows():
    assert any(groups["use_main_text"] for groups, _ in modeling.CANDIDATES)


def test_new_model_is_good_on_unseen_rows(spark, sf001):
    row = modeling.evaluate_trained_model_job(spark, sf001).first()
    assert row["auc"] >= 0.7 and row["micro_f1"] >= 0.4
    precision = row["true_positives"] / (row["true_positives"] + row["false_positives"])
    assert row["micro_precision"] == pytest.approx(precision)
    folder = modeling.source_folder(spark, "model-evaluation", sf001)
    assert spark.read.parquet(f"{folder}/predictions").count() == row["samples"]
    assert spark.read.json(f"{folder}/report/report_json").count() == 1


def test_new_notes_keep_the_model_until_it_is_trained_again(spark, sf0001, tmp_path):
    from notecoder.sources import tables

    source, work = str(tmp_path / "tables"), str(tmp_path / "stream")
    for name in (tables.NOTES, tables.DIAGNOSES, tables.DICTIONARY):
        spark.read.parquet(tables.table_path(sf0001, name)).write.parquet(tables.table_path(source, name))
    first = modeling.pinned_model(spark, source, work)
    tables.notes(spark, sf0001).withColumns({"row_id": F.col("row_id") + 10**9, "text": F.concat(F.lit("Addendum. "), "text")}).write.mode("append").parquet(
        tables.table_path(source, tables.NOTES))
    assert (modeling.registered_model(spark, source).weights == first.weights).all()
    later = modeling.registered_model(spark, source, retrain=True)
    assert later.weights.shape != first.weights.shape or (later.weights != first.weights).any()
    assert (modeling.pinned_model(spark, source, work).weights == first.weights).all()
