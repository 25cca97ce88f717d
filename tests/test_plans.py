"""Physical plans: filters reach the scan and Python runs only where intended."""

from __future__ import annotations

import pytest

from notecoder.plans import evaluation, labelled, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [
    labelled.build_labelled_dataset_job, labelled.top_code_flags_job, labelled.collapse_labels_job,
    text.extract_sections_job, text.tfidf_features_job, text.phrase_features_job,
    evaluation.roc_auc_per_code_job, evaluation.evaluate_scoring_run_job,
], ids=lambda j: j.__name__)
def test_no_python_in_sql_jobs(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_pushes_filters_and_prunes_columns(spark, sf0001):
    plan = _plan(labelled.labelled_dataset(spark, sf0001))
    assert "EqualTo(category,Discharge summary)" in plan
    assert "ReadSchema: struct<subject_id:bigint,hadm_id:bigint,category:string,text:string>" in plan
    assert "TakeOrderedAndProject" in plan
