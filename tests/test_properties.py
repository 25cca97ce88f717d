"""Property tests against brute force on small random inputs.

Scores are drawn from a coarse grid so ties are frequent; every metric must
agree with a direct Python computation and must not depend on how the rows
are partitioned.
"""

from __future__ import annotations

import hashlib
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notecoder.operators import evaluation as ev
from notecoder.operators import splits

CELLS = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 1),
                           st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0])), min_size=2, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return 0.0
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(rows):
    total = sum(y for y, _ in rows)
    if total == 0:
        return 0.0
    ap = 0.0
    for t in sorted({s for _, s in rows}, reverse=True):
        at = [y for y, s in rows if s == t]
        tp = sum(y for y, s in rows if s >= t)
        fp = sum(1 - y for y, s in rows if s >= t)
        ap += (sum(at) / total) * (tp / (tp + fp))
    return ap


def _frame(spark, cells, parts):
    rows = [("r", i, code, score, y) for i, (code, y, score) in enumerate(cells)]
    df = spark.createDataFrame(rows, "run_id string, hadm_id bigint, code string, score double, y int")
    return df.repartition(parts).withColumn("pred", (F.col("score") > 0.5).cast("int"))


@SETTINGS
@given(cells=CELLS, parts=st.integers(1, 5))
def test_ranking_metrics_match_brute_force(spark, cells, parts):
    df = _frame(spark, cells, parts)
    auc = {r.code: r.auc for r in ev.roc_auc(df).collect()}
    ap = {r.code: r.average_precision for r in ev.average_precision(df).collect()}
    for code in {c for c, _, _ in cells}:
        rows = [(y, s) for c, y, s in cells if c == code]
        assert math.isclose(auc[code], brute_auc(rows), abs_tol=1e-9)
        assert math.isclose(ap[code] or 0.0, brute_ap(rows), abs_tol=1e-9)


@SETTINGS
@given(cells=CELLS, parts=st.integers(1, 5))
def test_confusion_counts_sum_to_cells(spark, cells, parts):
    df = _frame(spark, cells, parts)
    counts = ev.confusion_counts(df).collect()
    assert sum(r.tp + r.fp + r.fn + r.tn for r in counts) == len(cells)
    for r in counts:
        rows = [(y, s) for c, y, s in cells if c == r.code]
        assert r.tp == sum(1 for y, s in rows if y == 1 and s > 0.5)
        assert r.tn == sum(1 for y, s in rows if y == 0 and s <= 0.5)


@SETTINGS
@given(ids=st.sets(st.text("abcdef0123456789", min_size=1, max_size=8), min_size=1, max_size=60),
       parts=st.integers(1, 4))
def test_exact_split_is_disjoint_complete_and_sized(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in sorted(ids)], "sample_id string").repartition(parts)
    got = {r.sample_id: r.split for r in splits.smallest_hash_split(df).collect()}
    assert set(got) == ids
    want_n = math.ceil(len(ids) / 10)
    by_hash = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert {i for i, s in got.items() if s == splits.VALIDATION} == set(by_hash[:want_n])
