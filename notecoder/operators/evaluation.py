"""Evaluation operators over scored cells.

A *cell* is one (run, admission, code) decision: ``run_id, hadm_id, code,
score, y`` and, when a threshold is known, ``pred``.  Everything here reads a
cells frame, so the same code scores a fresh model, a stored run or a
hand-built table.

Scale notes.  Confusion counts, losses and subset accuracy are plain grouped
aggregates with map-side combining.  Ranking metrics (curves, AUC, average
precision, tuned thresholds) first collapse equal scores, then run their
running sums inside coarse score buckets, adding each bucket's offset from a
per-bucket total.  So the work for one code is spread over up to
``SCORE_BUCKETS`` tasks instead of one, and the result stays exact because
the bucket is a monotone function of the score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notecoder.operators.joins import broadcast_if_small

RUN_CODE = ["run_id", "code"]
SCORE_BUCKETS = 1024
CLIP = 1e-15
IMBALANCE_EPS = 1e-6


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0.0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- cells

def run_labels(runs: DataFrame) -> DataFrame:
    """One row per run and label code with its 0-based ``label_idx``."""
    return runs.select("run_id", F.posexplode("label_order").alias("label_idx", "code")).select(
        "run_id", F.col("label_idx").cast("int"), "code")


def scored_cells(scores: DataFrame, diagnoses: DataFrame, runs: DataFrame | None = None,
                 threshold: float | None = 0.5) -> DataFrame:
    """Distinct scored cells with their truth ``y`` and, optionally, ``pred``.

    Exact copies in the score table count once.  ``y`` is 1 when the
    admission has a diagnosis row with exactly that code.  With ``threshold``
    a cell is predicted when its score is strictly above it; with ``None`` the
    run's own threshold from ``runs`` is used.
    """
    keys = ["hadm_id", "icd9_code"]
    cells = (scores.select("run_id", *keys, "score")
             .repartition(*keys)
             .dropDuplicates(["run_id", *keys]))
    truth = (diagnoses.select(*keys).where(F.col("icd9_code").isNotNull())
             .dropDuplicates(keys).withColumn("y", F.lit(1)))
    cells = (cells.join(truth, keys, "left")
             .select("run_id", "hadm_id", F.col("icd9_code").alias("code"), "score",
                     F.coalesce(F.col("y"), F.lit(0)).alias("y")))
    if threshold is None:
        if runs is None:
            raise ValueError("the runs table is needed for per-run thresholds")
        cut = broadcast_if_small(runs.select("run_id", F.col("threshold").alias("_t")))
        cells = cells.join(cut, "run_id").withColumn("pred", (F.col("score") > F.col("_t")).cast("int")).drop("_t")
    else:
        cells = cells.withColumn("pred", (F.col("score") > F.lit(float(threshold))).cast("int"))
    return cells


def cells_from_arrays(df: DataFrame, vocabulary: list[str], label_col: str = "y",
                      prob_col: str = "probability", key: str = "sample_id",
                      threshold: float = 0.5, run_id: str = "model") -> DataFrame:
    """Long cells from per-sample label and probability arrays in vocabulary order."""
    codes = F.array(*[F.lit(c) for c in vocabulary])
    exploded = df.select(key, F.explode(F.arrays_zip(
        codes.alias("code"), F.col(label_col).alias("y"), F.col(prob_col).alias("score"))).alias("c"))
    return exploded.select(
        F.lit(run_id).alias("run_id"), F.col(key).alias("hadm_id"), "c.code",
        F.col("c.score").cast("double").alias("score"), F.col("c.y").cast("int").alias("y"),
        (F.col("c.score") > F.lit(threshold)).cast("int").alias("pred"))


def compare_predictions(predictions: DataFrame, labelled: DataFrame, vocabulary: list[str],
                        threshold: float = 0.5, run_id: str = "model") -> DataFrame:
    """Predicted codes beside true codes as cells.

    ``predictions`` has ``sample_id`` and ``raw_probabilities`` in vocabulary
    order; ``labelled`` has ``sample_id`` and ``icd9_codes``.  The equi-join on
    ``sample_id`` yields one cell per sample and vocabulary code.
    """
    truth = labelled.select("sample_id", F.array_distinct(F.filter(
        F.split("icd9_codes", ", "), lambda c: c != "")).alias("_true"))
    y = F.array(*[F.array_contains("_true", F.lit(c)).cast("int") for c in vocabulary])
    joined = predictions.select("sample_id", "raw_probabilities").join(truth, "sample_id")
    return cells_from_arrays(joined.withColumn("_y", y), vocabulary, "_y", "raw_probabilities",
                             threshold=threshold, run_id=run_id)


# ---------------------------------------------------------------- confusion based

def run_samples(cells: DataFrame) -> DataFrame:
    """Distinct scored admissions per run."""
    return cells.groupBy("run_id").agg(F.countDistinct("hadm_id").alias("samples"))


def confusion_counts(cells: DataFrame) -> DataFrame:
    """TP, FP, FN, TN per run and code, and the run's sample count."""
    pred, y = F.col("pred") == 1, F.col("y") == 1
    counts = cells.groupBy(*RUN_CODE).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))
    return counts.join(run_samples(cells), "run_id").select(
        "run_id", "code", "tp", "fp", "fn", "tn", "samples")


def with_code_scores(counts: DataFrame) -> DataFrame:
    """Add prevalence, precision, recall and F1 to confusion counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*",
        ratio(tp + fn, F.col("samples")).alias("prevalence"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def per_code_metrics(cells: DataFrame) -> DataFrame:
    return with_code_scores(confusion_counts(cells)).select(
        "run_id", "code", "prevalence", "precision", "recall", "f1")


def micro_metrics(cells: DataFrame) -> DataFrame:
    """Precision, recall and F1 from counts pooled over all cells of a run."""
    pred, y = F.col("pred") == 1, F.col("y") == 1
    pooled = cells.groupBy("run_id").agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return pooled.select(
        "run_id", "tp", "fp", "fn", "tn",
        ratio(tp, tp + fp).alias("micro_precision"),
        ratio(tp, tp + fn).alias("micro_recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("micro_f1"))


def over_label_order(per_code: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """Per-code values for every label of every run; a label without cells gets 0."""
    joined = labels.join(per_code, RUN_CODE, "left")
    return joined.select("run_id", "label_idx", "code",
                         *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns])


def macro_metrics(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Means over each run's label codes and both macro F1 variants.

    ``f1_macro`` is the mean per-code F1; ``macro_f1`` is the harmonic mean
    of macro precision and macro recall.
    """
    per_code = over_label_order(per_code_metrics(cells), labels, ["precision", "recall", "f1"])
    means = per_code.groupBy("run_id").agg(
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("f1_macro"))
    p, r = F.col("macro_precision"), F.col("macro_recall")
    return means.select("run_id", "macro_precision", "macro_recall", "f1_macro",
                        ratio(2 * p * r, p + r).alias("macro_f1"))


def subset_accuracy(cells: DataFrame) -> DataFrame:
    """Share of a run's admissions whose every cell decision is right."""
    per_sample = cells.groupBy("run_id", "hadm_id").agg(
        F.bool_and(F.col("pred") == F.col("y")).alias("right"))
    return per_sample.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.col("right").cast("double")).alias("subset_accuracy"))


def clipped_logloss(score: Column, y: Column) -> Column:
    p = F.least(F.greatest(score, F.lit(CLIP)), F.lit(1 - CLIP))
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def weighted_log_loss(cells: DataFrame) -> DataFrame:
    """Mean cell cross-entropy per run, plain and weighted by ``neg / (pos + eps)``.

    The weighted mean divides by the cell count, not by the weight sum.
    """
    per_code = cells.groupBy(*RUN_CODE).agg(
        F.sum(clipped_logloss(F.col("score"), F.col("y"))).alias("loss_sum"),
        F.sum("y").alias("pos"), F.count(F.lit(1)).alias("n"))
    weight = (F.col("n") - F.col("pos")) / (F.col("pos") + F.lit(IMBALANCE_EPS))
    return per_code.groupBy("run_id").agg(
        (F.sum("loss_sum") / F.sum("n")).alias("loss"),
        (F.sum(weight * F.col("loss_sum")) / F.sum("n")).alias("weighted_loss"))


# ---------------------------------------------------------------- ranking metrics

def score_bucket(score: Column, buckets: int = SCORE_BUCKETS) -> Column:
    """A coarse, monotone bucket of a probability-like score."""
    raw = F.floor(score * F.lit(buckets)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1))


def score_points(cells: DataFrame, keys: list[str] = RUN_CODE,
                 buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One row per key and distinct score with ``pos``/``neg`` at that score and
    ``tp``/``fp``: the positives and negatives scoring at least that much;
    ``P``/``N`` are the key's totals."""
    points = cells.groupBy(*keys, "score").agg(
        F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    points = points.withColumn("_b", score_bucket(F.col("score"), buckets))
    totals = points.groupBy(*keys, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    totals = totals.select(
        *keys, "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_tp0"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_fp0"),
        F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    within = Window.partitionBy(*keys, "_b").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return points.join(totals, [*keys, "_b"]).select(
        *keys, "score", "pos", "neg",
        (F.col("_tp0") + F.sum("pos").over(within)).alias("tp"),
        (F.col("_fp0") + F.sum("neg").over(within)).alias("fp"),
        "P", "N")


def threshold_curve(cells: DataFrame) -> DataFrame:
    """ROC and precision-recall points at every distinct score of a run and code."""
    pts = score_points(cells)
    return pts.select(
        *RUN_CODE, "score", "tp", "fp",
        ratio(F.col("tp"), F.col("P")).alias("tpr"),
        ratio(F.col("fp"), F.col("N")).alias("fpr"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def roc_auc(cells: DataFrame) -> DataFrame:
    """Exact ROC AUC per run and code: the share of (positive, negative) pairs
    ranked right, ties half; 0.0 without positives or negatives."""
    pts = score_points(cells)
    above = F.col("tp") - F.col("pos")
    pair_wins = F.col("neg") * (above + F.lit(0.5) * F.col("pos"))
    agg = pts.groupBy(*RUN_CODE).agg(F.sum(pair_wins).alias("_w"),
                                     F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(*RUN_CODE, ratio(F.col("_w"), F.col("P") * F.col("N")).alias("auc"))


def average_precision(cells: DataFrame) -> DataFrame:
    """Step sum of recall gain times precision over descending distinct scores."""
    pts = score_points(cells)
    step = ratio(F.col("pos"), F.col("P")) * ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    return pts.groupBy(*RUN_CODE).agg(F.sum(step).alias("average_precision"))


def per_code_thresholds(cells: DataFrame) -> DataFrame:
    """The distinct score maximising F1 (``score >= t``) per run and code,
    ties to the highest candidate."""
    pts = score_points(cells)
    fn = F.col("P") - F.col("tp")
    f1 = ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + fn)
    best = pts.select(*RUN_CODE, F.struct(f1.alias("f1"), F.col("score").alias("t")).alias("c"))
    return best.groupBy(*RUN_CODE).agg(F.max("c").alias("c")).select(
        *RUN_CODE, F.col("c.t").alias("threshold"), F.col("c.f1").alias("f1"))


def approx_roc_auc(cells: DataFrame, points: int = 1000, sketch_size: int = 2000) -> DataFrame:
    """ROC AUC per run and code from one mergeable quantile sketch for each class.

    The scores at evenly spaced ranks stand for each class, and their exact AUC is taken.
    The error, some thousandths, doesn't depend on how scores are distributed. Only codes
    with both classes are returned.
    """
    def sketch(y: int) -> Column:
        return F.kll_sketch_agg_double(F.when(F.col("y") == y, F.col("score")), F.lit(sketch_size))

    both = cells.groupBy(*RUN_CODE).agg(
        F.sum("y").alias("P"), F.count(F.lit(1)).alias("n"), sketch(1).alias("_pos"), sketch(0).alias("_neg")).where(
        (F.col("P") > 0) & (F.col("P") < F.col("n")))
    ranks = F.array(*[F.lit((k + 0.5) / points) for k in range(points)])
    classes = F.array(*[F.struct(F.lit(y).alias("y"), F.kll_sketch_get_quantile_double(name, ranks).alias("scores"))
                        for y, name in ((1, "_pos"), (0, "_neg"))])
    picked = both.select(*RUN_CODE, F.explode(classes).alias("c")).select(*RUN_CODE, "c.y", F.explode("c.scores").alias("score"))
    return roc_auc(picked)


# ---------------------------------------------------------------- decoding

def decode_predictions(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and admission: scores in label order, predicted and true codes."""
    per_sample = cells.groupBy("run_id", "hadm_id").agg(
        F.map_from_entries(F.collect_list(F.struct("code", "score"))).alias("_scores"),
        F.collect_list(F.when(F.col("y") == 1, F.col("code"))).alias("_true"))
    catalog = broadcast_if_small(runs.select("run_id", "label_order", "threshold"))
    joined = per_sample.join(catalog, "run_id")
    prob = F.transform("label_order", lambda c: F.try_element_at(F.col("_scores"), c))
    predicted = F.filter("label_order", lambda c: F.coalesce(
        F.try_element_at(F.col("_scores"), c) > F.col("threshold"), F.lit(False)))
    true = F.filter("label_order", lambda c: F.array_contains(F.col("_true"), c))
    return joined.select(
        "run_id", "hadm_id", prob.alias("probabilities"),
        predicted.alias("predicted_codes"), true.alias("true_codes")).withColumn(
        "subset_correct", F.col("predicted_codes") == F.col("true_codes"))


def decode_with_thresholds(cells: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Decode with one threshold per run and code (``score >= t``); codes ascending."""
    cut = thresholds.select(*RUN_CODE, F.col("threshold").alias("_t"))
    joined = cells.join(broadcast_if_small(cut), RUN_CODE, "left")
    pred = F.coalesce(F.col("score") >= F.col("_t"), F.lit(False))
    return joined.groupBy("run_id", "hadm_id").agg(
        F.array_sort(F.collect_list(F.when(pred, F.col("code")))).alias("predicted_codes"),
        F.array_sort(F.collect_list(F.when(F.col("y") == 1, F.col("code")))).alias("true_codes"))


# ---------------------------------------------------------------- summaries

def code_report(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Per run and label code: prevalence, precision, recall, F1 and ROC AUC, in
    label order, with ``csv_rank`` by falling prevalence (ties by label order)."""
    metrics = per_code_metrics(cells).join(roc_auc(cells), RUN_CODE, "full")
    rows = over_label_order(metrics, labels, ["prevalence", "precision", "recall", "f1", "auc"])
    rank = Window.partitionBy("run_id").orderBy(F.desc("prevalence"), F.asc("label_idx"))
    return rows.withColumn("csv_rank", F.row_number().over(rank).cast("int"))


def evaluate(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """One summary row per run with cells: counts, micro and macro scores,
    subset accuracy, macro ROC AUC and mean log loss."""
    micro = micro_metrics(cells)
    macro = macro_metrics(cells, labels)
    subset = subset_accuracy(cells)
    auc = over_label_order(roc_auc(cells), labels, ["auc"]).groupBy("run_id").agg(
        F.avg("auc").alias("auc"))
    loss = weighted_log_loss(cells).select("run_id", "loss")
    return (subset.join(micro, "run_id").join(macro, "run_id", "left")
            .join(auc, "run_id", "left").join(loss, "run_id")
            .select("run_id", "samples",
                    F.col("tp").alias("true_positives"), F.col("fp").alias("false_positives"),
                    F.col("fn").alias("false_negatives"), F.col("tn").alias("true_negatives"),
                    "micro_precision", "micro_recall", "micro_f1",
                    "macro_precision", "macro_recall", "macro_f1", "f1_macro",
                    "subset_accuracy", "auc", "loss"))


def rank_runs(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Runs ranked by macro F1 (mean per-code F1 over label codes), ties by id."""
    scored = labels.join(cells.select("run_id").distinct(), "run_id", "left_semi")
    f1 = over_label_order(per_code_metrics(cells), scored, ["f1"]).groupBy("run_id").agg(
        F.avg("f1").alias("f1_macro"))
    order = Window.orderBy(F.desc("f1_macro"), F.asc("run_id"))
    return f1.select("run_id", "f1_macro", F.row_number().over(order).cast("int").alias("rank")) \
        .withColumn("is_best", F.col("rank") == 1)


# ---------------------------------------------------------------- comparing runs

def compare_runs(cells: DataFrame, labels: DataFrame, resamples: int = 2000, part_rows: int = 10_000) -> DataFrame:
    """The difference in macro F1 of every two runs, with the range that chance explains.

    Only admissions and label codes that both runs have count. In each resample an
    admission counts as often as a Poisson draw of mean 1 says, the same for both runs.
    For many admissions that equals drawing as many with replacement, and needs no
    agreement between tasks. ``lower`` and ``upper`` hold the middle 95 % of resamples.
    """
    pairs = labels.select(F.col("run_id").alias("run_a"), "code").distinct().join(
        labels.select(F.col("run_id").alias("run_b"), "code").distinct(), "code").where("run_a < run_b").groupBy(
        "run_a", "run_b").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    pred, y = F.col("pred") == 1, F.col("y") == 1
    # What each cell adds to F1 = 2 TP / (2 TP + FP + FN): a hit, an error or nothing.
    mark = F.when(pred & y, 1).when(pred | y, 2)
    marks = cells.groupBy("run_id", "hadm_id").agg(F.map_from_entries(F.collect_list(
        F.when(mark.isNotNull(), F.struct("code", mark.alias("mark"))))).alias("marks"))
    parts = max(-(-marks.select("hadm_id").distinct().count() // part_rows), 1)

    def side(name: str) -> DataFrame:
        return marks.select("hadm_id", F.col("run_id").alias(f"run_{name}"), F.col("marks").alias(f"marks_{name}"))

    def in_order(name: str) -> Column:
        return F.transform("codes", lambda c: F.coalesce(F.try_element_at(F.col(f"marks_{name}"), c), F.lit(0))).alias(name)

    both = side("a").join(side("b"), "hadm_id").where("run_a < run_b").join(broadcast_if_small(pairs), ["run_a", "run_b"]).select(
        "run_a", "run_b", "hadm_id", F.pmod(F.xxhash64("hadm_id"), F.lit(parts)).alias("part"), in_order("a"), in_order("b"))

    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hadm_id")
        a, b = np.stack(rows["a"]), np.stack(rows["b"])
        found = np.concatenate([a == 1, a == 2, b == 1, b == 2], axis=1).astype(np.float32)
        rng, sums = np.random.default_rng([42, key[2]]), np.zeros((resamples + 1, found.shape[1]))
        for first in range(0, len(found), 1000):
            part = found[first:first + 1000]
            times = rng.poisson(1, (resamples + 1, len(part))).astype(np.float32)
            times[0] = 1  # the admissions as they are
            sums += times @ part
        sample, code = np.divmod(np.arange((resamples + 1) * a.shape[1]), a.shape[1])
        counts = {name: s.ravel() for name, s in zip(("hits_a", "errors_a", "hits_b", "errors_b"), np.split(sums, 4, axis=1))}
        return pd.DataFrame({"run_a": key[0], "run_b": key[1], "sample": sample, "code": code, "n": len(rows)} | counts)

    drawn = both.groupBy("run_a", "run_b", "part").applyInPandas(
        draw, "run_a string, run_b string, sample int, code int, n long, "
              "hits_a double, errors_a double, hits_b double, errors_b double")
    totals = drawn.groupBy("run_a", "run_b", "sample", "code").agg(
        *[F.sum(c).alias(c) for c in ("n", "hits_a", "errors_a", "hits_b", "errors_b")])

    def f1(name: str) -> Column:
        hits = 2 * F.col(f"hits_{name}")
        return ratio(hits, hits + F.col(f"errors_{name}"))

    differences = totals.groupBy("run_a", "run_b", "sample").agg(
        F.max("n").alias("n"), (F.avg(f1("a")) - F.avg(f1("b"))).alias("difference"))
    resampled = F.when(F.col("sample") > 0, F.col("difference"))
    return differences.groupBy("run_a", "run_b").agg(
        F.max("n").alias("admissions"), F.max(F.when(F.col("sample") == 0, F.col("difference"))).alias("difference"),
        F.percentile(resampled, F.lit(0.025)).alias("lower"), F.percentile(resampled, F.lit(0.975)).alias("upper"))
