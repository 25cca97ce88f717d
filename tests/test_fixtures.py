"""Small hand-built inputs with known answers: cohort quirks, text rules,
tied scores and subword framing.  All rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from notecoder.functions import text as tx
from notecoder.operators import cohort, encoding
from notecoder.operators import evaluation as ev
from notecoder.plans import text as txt

NOTE_SCHEMA = "row_id bigint, subject_id bigint, hadm_id bigint, chartdate date, category string, " \
              "iserror int, text string"


@pytest.fixture(scope="module")
def cohort_tables(spark):
    day = datetime.date(2150, 1, 1)
    notes = spark.createDataFrame([
        (1, 1, 10, day, "Discharge summary", None, "alpha"),
        (2, 1, 10, day, "Discharge summary", None, "alpha"),
        (3, 1, 10, day, "Discharge summary", None, "addendum"),
        (4, 2, 20, day, "Discharge summary", 1, "flagged"),
        (5, 2, 20, day, "Nursing", None, "shift"),
        (6, 3, None, day, "Discharge summary", None, "orphan"),
        (7, 4, 40, day, "Discharge summary", None, "rare"),
        (8, 5, 50, day, "discharge summary", None, "case"),
    ], NOTE_SCHEMA)
    diagnoses = spark.createDataFrame([
        (1, 1, 10, 1, "4019"), (2, 1, 10, 2, "0389"), (3, 2, 20, 1, "4019"), (4, 2, 20, 2, "V053"),
        (5, 4, 40, 1, "E8859"), (6, 5, 50, 1, "4019"), (7, 5, 50, 2, "0389"), (8, 5, 50, 3, "V053"),
        (9, 6, 60, None, None),
    ], "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string")
    dictionary = spark.createDataFrame([
        (1, "4019", "Pressure", "High pressure"), (2, "0389", "Infection", "Infection; unspecified"),
        (3, "E8859", "Fall", "Fall"),
    ], "row_id bigint, icd9_code string, short_title string, long_title string")
    return notes, diagnoses, dictionary


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_top_codes_ties_by_code(cohort_tables):
    _, diagnoses, _ = cohort_tables
    got = _rows(cohort.top_codes(diagnoses, 3))
    assert got == [(1, "4019", 3), (2, "0389", 2), (3, "V053", 2)]


def test_labelled_rows_double_codes_for_equal_snippets(cohort_tables):
    labelled = cohort.build_labelled(*cohort_tables, k=3).select(
        "subject_id", "hadm_id", "summary_snippet", "icd9_codes", "code_count")
    assert _rows(labelled) == [
        (1, 10, "addendum", "4019, 0389", 2),
        (1, 10, "alpha", "4019, 4019, 0389, 0389", 4),
        (2, 20, "flagged", "4019", 1),
    ]


def test_labelled_options(cohort_tables):
    error_free = cohort.build_labelled(*cohort_tables, k=3, drop_errors=True)
    assert [r.summary_snippet for r in error_free.orderBy("summary_snippet").collect()] == ["addendum", "alpha"]
    deduped = cohort.build_labelled(*cohort_tables, k=3, dedupe=True).where("summary_snippet = 'alpha'")
    assert deduped.first().icd9_codes == "4019, 0389"


def test_pairs_pad_the_shorter_list(cohort_tables):
    labelled = cohort.build_labelled(*cohort_tables, k=3).where("summary_snippet = 'addendum'")
    pairs = cohort.pair_codes_with_titles(labelled).orderBy("pos").collect()
    assert [(p.icd9_code, p.title) for p in pairs] == [
        ("4019", "High pressure"), ("0389", "Infection"), (cohort.MISSING_CODE, "unspecified")]


@pytest.mark.parametrize("func,raw,want", [
    (tx.clean_text_simple, "\t a\n\nb   c ", "a b  c"),
    (tx.standardize_placeholders, "[**2150-3-4**] [**3-4**] [**2150**]",
     "[DATE] [DEIDENTIFIED] [DEIDENTIFIED]"),
    (tx.standardize_placeholders, "[**Hospital Ward Name 1**] [**Last Name 2**]", "[HOSPITAL] [NAME]"),
    (tx.standardize_placeholders, "[**Telephone/Fax (1) 3**] [**State 4**] [**cut",
     "[PHONE] [STATE] [**cut"),
    (tx.normalize_whitespace, " a \t b \r\n\r\n  c\n", "a b\nc"),
])
def test_text_rules(spark, func, raw, want):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(func("t")).first()[0] == want


SECTIONED = ("Chief Complaint:\nDry cough\nSocial History:\nKeeps bees\nAssessment and Plan: rest\n"
             "Brief Hospital Course:\nGot better.\nDischarge Diagnosis:\nPrimary: flu\n"
             "Discharge Condition:\nGood\nIMPRESSION:\n")


def test_sections_flags_and_weighted_text(spark):
    df = spark.createDataFrame([(1, SECTIONED)], "row_id bigint, summary_snippet_clean string")
    out = txt.with_weighted_text(txt.with_section_flags(txt.with_sections(df))).first().asDict()
    assert (out["section_CHIEF_COMPLAINT"], out["section_CHIEF_COMPLAINT_length"],
            out["section_CHIEF_COMPLAINT_words"]) == ("Dry cough", 9, 2)
    assert out["section_ASSESSMENT_AND_PLAN"] == "rest"
    assert out["section_HOSPITAL_COURSE"] == "Got better."
    assert out["section_DISCHARGE_DIAGNOSIS"] == "Primary: flu"
    assert out["has_IMPRESSION"] == 0 and out["section_IMPRESSION_words"] == 0
    assert sum(out[f"has_{s}"] for s in txt.SECTION_NAMES) == 4
    assert out["clinical_weighted_text"] == "Primary: flu Dry cough rest Got better."


@pytest.fixture(scope="module")
def tied_cells(spark):
    rows = [(1, 1, 0.9, 0, 0.1), (2, 0, 0.8, 1, 0.7), (3, 1, 0.8, 1, 0.5), (4, 0, 0.4, 0, 0.2),
            (5, 1, 0.3, 0, 0.6)]
    long = [("r", s, "A", sa, ya) for s, ya, sa, _, _ in rows] + \
           [("r", s, "B", sb, yb) for s, _, _, yb, sb in rows]
    df = spark.createDataFrame(long, "run_id string, hadm_id bigint, code string, score double, y int")
    return df.withColumn("pred", (F.col("score") > 0.5).cast("int"))


def test_confusion_counts_at_the_boundary(tied_cells):
    got = {r.code: (r.tp, r.fp, r.fn, r.tn) for r in ev.confusion_counts(tied_cells).collect()}
    assert got == {"A": (2, 1, 1, 1), "B": (1, 1, 1, 2)}


def test_ranking_metrics_with_ties(tied_cells):
    auc = {r.code: r.auc for r in ev.roc_auc(tied_cells).collect()}
    ap = {r.code: r.average_precision for r in ev.average_precision(tied_cells).collect()}
    assert auc["A"] == pytest.approx(7 / 12) and auc["B"] == pytest.approx(5 / 6)
    assert ap["A"] == pytest.approx(34 / 45) and ap["B"] == pytest.approx(5 / 6)


def test_pooled_scores(tied_cells):
    assert ev.micro_metrics(tied_cells).first().micro_f1 == pytest.approx(0.6)
    assert ev.subset_accuracy(tied_cells).first().subset_accuracy == pytest.approx(0.4)


VOCAB = {"[PAD]": 0, "[UNK]": 100, "[CLS]": 101, "[SEP]": 102, "[MASK]": 103,
         "heart": 104, "fail": 105, "##ure": 106, "acute": 107}


@pytest.mark.parametrize("raw,want", [
    ("Heart failure", [101, 104, 105, 106, 102, 0]),
    ("zzz", [101, 100, 102, 0, 0, 0]),
    ("", [101, 102, 0, 0, 0, 0]),
    ("acute heart failure acute", [101, 107, 104, 105, 106, 102]),
])
def test_word_pieces_framed_and_padded(spark, raw, want):
    tok = encoding.wordpiece_tokenizer_json(VOCAB)
    df = spark.createDataFrame([(raw,)], "t string").select(encoding.token_ids("t", tok).alias("ids"))
    row = encoding.truncate_and_pad(df, "ids", 6, encoding.BERT_BOUNDARIES).first()
    assert row.input_ids == want
    assert row.attention_mask == [1 if i != 0 else 0 for i in want]


def test_longest_padding(spark):
    df = spark.createDataFrame([([5, 6, 7],), ([8],)], "ids array<int>")
    rows = encoding.truncate_and_pad(df, "ids", 512, encoding.BERT_BOUNDARIES, padding="longest").collect()
    assert sorted(r.input_ids for r in rows) == [[101, 5, 6, 7, 102], [101, 8, 102, 0, 0]]
