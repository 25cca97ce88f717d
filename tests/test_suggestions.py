"""Codes suggested out of the whole dictionary; the small rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from notecoder.operators import suggestions

KEY = "subject_id long, hadm_id long"


def test_best_codes_match_scoring_the_whole_dictionary(spark):
    rates = [(f"c{k}", f"t{k}", max(0.1 * (k % 7), 0.05 * (k % 5)), 0.05 * (k % 5)) for k in range(30)]
    named = {(1, 1): ["c4", "c9", "c7"], (1, 2): [], (2, 3): [f"c{k}" for k in range(12)]}
    got = suggestions.suggest_codes(
        spark.createDataFrame(list(named), KEY), spark.createDataFrame([(*a, c) for a, cs in named.items() for c in cs], f"{KEY}, icd9_code string"),
        spark.createDataFrame(rates, "icd9_code string, long_title string, if_named double, otherwise double"), k=4)
    want = {(*a, rank, code) for a, cs in named.items() for rank, (_, code) in enumerate(
        sorted((-(yes if code in cs else no), code) for code, _, yes, no in rates)[:4], 1)}
    assert {(r.subject_id, r.hadm_id, r["rank"], r.icd9_code) for r in got.collect()} == want


def test_rates_without_and_with_admissions_to_learn_from(spark):
    dictionary = spark.createDataFrame([("1", "Gout"), ("1", "Gout"), ("2", "Fever"), (None, "Cough")], "icd9_code string, long_title string")
    notes = spark.createDataFrame([(1, 1, 1, "gout"), (2, 1, 1, None), (3, 2, 2, "fever, cough")], f"row_id long, {KEY}, text string")
    diagnoses = spark.createDataFrame([(1, 1, "1"), (1, 1, "1"), (2, 2, None), (2, 2, "1")], f"{KEY}, icd9_code string")
    named = suggestions.named_codes(notes, dictionary)
    assert {tuple(r) for r in named.collect()} == {(1, 1, "1"), (2, 2, "2")}
    admissions = notes.select("subject_id", "hadm_id").distinct()
    none = suggestions.fit_code_rates(admissions.where(F.lit(False)), named, diagnoses, dictionary)
    assert {tuple(r) for r in none.collect()} == {("1", "Gout", 0.5, 0.0), ("2", "Fever", 0.5, 0.0)}
    rates = {r.icd9_code: r for r in suggestions.fit_code_rates(admissions, named, diagnoses, dictionary).collect()}
    # Of two names one was coded, and of two other pairs of admission and code one.
    assert rates["1"].if_named == pytest.approx((1 + 2.5) / 6) and rates["1"].otherwise == pytest.approx((1 + 2.5) / 6)
    assert rates["2"].otherwise == pytest.approx(2.5 / 6)
