"""Two runs compared by resampling, against drawing admissions with replacement."""

from __future__ import annotations

import numpy as np
import pytest

from notecoder.operators import evaluation as ev


def _difference(a, b, y, drawn):
    def f1(pred):
        p, t = pred[drawn], y[drawn]
        hits, errors = (p & t).sum(0), (p ^ t).sum(0)
        return np.where(hits + errors > 0, 2 * hits / np.maximum(2 * hits + errors, 1), 0).mean()
    return f1(a) - f1(b)


def test_range_matches_brute_force(spark):
    """Made-up decisions of two runs on 150 admissions, the last ten scored by one run only."""
    rng = np.random.default_rng(5)
    y = rng.random((150, 3)) < [0.5, 0.3, 0.1]
    a, b = y ^ (rng.random(y.shape) < 0.2), y ^ (rng.random(y.shape) < 0.3)
    cells = [(run, k, code, 0.5, int(y[k, c]), int(pred[k, c])) for run, pred, n in (("a", a, 150), ("b", b, 140))
             for k in range(n) for c, code in enumerate("xyz")]
    cells += [("a", 0, "other", 0.5, 1, 1), ("c", 999, "x", 0.5, 1, 1), ("d", 0, "q", 0.5, 1, 1)]
    cells = spark.createDataFrame(cells, "run_id string, hadm_id long, code string, score double, y int, pred int")
    labels = ev.run_labels(spark.createDataFrame(
        [("a", ["z", "x", "y", "other"]), ("b", ["x", "y", "z"]), ("c", ["x"]), ("d", ["q"])], "run_id string, label_order array<string>"))
    for part_rows in (10_000, 40):
        row, = ev.compare_runs(cells, labels, part_rows=part_rows).collect()
        y2, a2, b2 = y[:140], a[:140], b[:140]
        assert (row.run_a, row.run_b, row.admissions) == ("a", "b", 140)
        assert row.difference == pytest.approx(_difference(a2, b2, y2, np.arange(140)), abs=1e-9)
        drawn = [_difference(a2, b2, y2, rng.integers(0, 140, 140)) for _ in range(10_000)]
        lower, upper = np.quantile(drawn, [0.025, 0.975])
        assert abs(row.lower - lower) < (upper - lower) / 10 and abs(row.upper - upper) < (upper - lower) / 10


def test_nothing_to_compare(spark):
    cells = spark.createDataFrame([], "run_id string, hadm_id long, code string, score double, y int, pred int")
    labels = spark.createDataFrame([], "run_id string, label_idx int, code string")
    assert ev.compare_runs(cells, labels).collect() == []
