"""Jobs that evaluate earlier scoring runs from their stored code scores.

Each ``*_job(spark, source_dir)`` reads ``code_scores``, ``diagnoses_icd``
and, where needed, ``model_runs`` and returns one result table.  The
``*_SQL`` constants state the same results in DuckDB SQL; the ranking metrics
there are written as brute-force pair counts, independent of the bucketed
running sums used on Spark.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from notecoder.operators import evaluation as ev
from notecoder.session import checkpoint_root, work_folder
from notecoder.sources import tables
from notecoder.sources.reports import write_report

# ------------------------------------------------------------------ SQL

CELLS_CTE = """cells AS (
    SELECT s.run_id, s.hadm_id, s.icd9_code AS code, s.score,
           CASE WHEN EXISTS (SELECT 1 FROM diagnoses_icd d
                             WHERE d.hadm_id = s.hadm_id AND d.icd9_code = s.icd9_code)
                THEN 1 ELSE 0 END AS y
    FROM (SELECT DISTINCT run_id, hadm_id, icd9_code, score FROM code_scores) s)"""

FIXED_CUT_CTE = f"""{CELLS_CTE},
c AS (SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS pred FROM cells)"""

RUN_CUT_CTE = f"""{CELLS_CTE},
c AS (SELECT cells.*, CASE WHEN score > r.threshold THEN 1 ELSE 0 END AS pred
      FROM cells JOIN model_runs r USING (run_id))"""

LABELS_CTE = """labels AS (
    SELECT run_id, unnest(label_order) AS code,
           (generate_subscripts(label_order, 1) - 1)::INTEGER AS label_idx
    FROM model_runs)"""


def _div(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END"


COUNTS_CTE = f"""counts AS (
    SELECT run_id, code,
           count_if(pred = 1 AND y = 1)::BIGINT AS tp, count_if(pred = 1 AND y = 0)::BIGINT AS fp,
           count_if(pred = 0 AND y = 1)::BIGINT AS fn, count_if(pred = 0 AND y = 0)::BIGINT AS tn
    FROM c GROUP BY run_id, code),
samples AS (SELECT run_id, count(DISTINCT hadm_id)::BIGINT AS samples FROM c GROUP BY run_id),
per_code AS (
    SELECT counts.*, samples.samples,
           {_div('tp + fn', 'samples.samples')} AS prevalence,
           {_div('tp', 'tp + fp')} AS precision,
           {_div('tp', 'tp + fn')} AS recall,
           {_div('2 * tp', '2 * tp + fp + fn')} AS f1
    FROM counts JOIN samples USING (run_id))"""

PAIR_AUC_CTE = """pair_auc AS (
    SELECT p.run_id, p.code,
           avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
    FROM cells p JOIN cells n ON p.run_id = n.run_id AND p.code = n.code AND p.y = 1 AND n.y = 0
    GROUP BY p.run_id, p.code),
code_auc AS (
    SELECT k.run_id, k.code, coalesce(a.auc, 0.0) AS auc
    FROM (SELECT DISTINCT run_id, code FROM cells) k LEFT JOIN pair_auc a USING (run_id, code))"""

POINTS_CTE = """pts AS (SELECT run_id, code, score, sum(y) AS pos, sum(1 - y) AS neg
        FROM cells GROUP BY run_id, code, score),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY run_id, code) AS P,
               sum(neg) OVER (PARTITION BY run_id, code) AS N
        FROM pts
        WINDOW w AS (PARTITION BY run_id, code ORDER BY score DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

THRESHOLDS_CTE = f"""{POINTS_CTE},
cand AS (SELECT run_id, code, score AS threshold,
                {_div('2 * tp', '2 * tp + fp + (P - tp)')} AS f1 FROM cum),
thr AS (SELECT run_id, code, threshold, f1 FROM (
            SELECT *, row_number() OVER (PARTITION BY run_id, code
                                         ORDER BY f1 DESC, threshold DESC) AS rn FROM cand)
        WHERE rn = 1)"""

CONFUSION_COUNTS_SQL = f"""
WITH {FIXED_CUT_CTE}, {COUNTS_CTE}
SELECT run_id, code, tp, fp, fn, tn, samples FROM per_code
"""

PER_CODE_METRICS_SQL = f"""
WITH {FIXED_CUT_CTE}, {COUNTS_CTE}
SELECT run_id, code, prevalence, precision, recall, f1 FROM per_code
"""

MICRO_METRICS_SQL = f"""
WITH {FIXED_CUT_CTE},
pooled AS (SELECT run_id, count_if(pred = 1 AND y = 1) AS tp, count_if(pred = 1 AND y = 0) AS fp,
                  count_if(pred = 0 AND y = 1) AS fn FROM c GROUP BY run_id)
SELECT run_id, {_div('tp', 'tp + fp')} AS micro_precision, {_div('tp', 'tp + fn')} AS micro_recall,
       {_div('2 * tp', '2 * tp + fp + fn')} AS micro_f1
FROM pooled
"""

MACRO_METRICS_SQL = f"""
WITH {FIXED_CUT_CTE}, {COUNTS_CTE}, {LABELS_CTE},
means AS (SELECT l.run_id, avg(coalesce(p.precision, 0.0)) AS mp, avg(coalesce(p.recall, 0.0)) AS mr,
                 avg(coalesce(p.f1, 0.0)) AS f1_macro
          FROM labels l LEFT JOIN per_code p USING (run_id, code) GROUP BY l.run_id)
SELECT run_id, mp AS macro_precision, mr AS macro_recall, f1_macro,
       {_div('2 * mp * mr', 'mp + mr')} AS macro_f1
FROM means
"""

SUBSET_ACCURACY_SQL = f"""
WITH {FIXED_CUT_CTE},
per_sample AS (SELECT run_id, hadm_id, bool_and(pred = y) AS ok FROM c GROUP BY run_id, hadm_id)
SELECT run_id, count(*)::BIGINT AS samples, avg(ok::INTEGER)::DOUBLE AS subset_accuracy
FROM per_sample GROUP BY run_id
"""

THRESHOLD_CURVE_SQL = f"""
WITH {CELLS_CTE}, {POINTS_CTE}
SELECT run_id, code, score, tp::BIGINT AS tp, fp::BIGINT AS fp,
       {_div('tp', 'P')} AS tpr, {_div('fp', 'N')} AS fpr, {_div('tp', 'tp + fp')} AS precision
FROM cum
"""

ROC_AUC_PER_CODE_SQL = f"""
WITH {CELLS_CTE}, {PAIR_AUC_CTE}
SELECT run_id, code, auc FROM code_auc
"""

AVERAGE_PRECISION_PER_CODE_SQL = f"""
WITH {CELLS_CTE}, {POINTS_CTE}
SELECT run_id, code,
       coalesce(sum(CASE WHEN P = 0 THEN 0.0 ELSE pos::DOUBLE / P * tp::DOUBLE / (tp + fp) END), 0.0)
         AS average_precision
FROM cum GROUP BY run_id, code
"""

WEIGHTED_LOG_LOSS_SQL = f"""
WITH {CELLS_CTE},
pc AS (SELECT run_id, code,
              sum(-(y * ln(p) + (1 - y) * ln(1 - p))) AS loss_sum, sum(y) AS pos, count(*) AS n
       FROM (SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM cells)
       GROUP BY run_id, code)
SELECT run_id, sum(loss_sum) / sum(n) AS loss,
       sum((n - pos) / (pos + 1e-6) * loss_sum) / sum(n) AS weighted_loss
FROM pc GROUP BY run_id
"""

PER_CODE_THRESHOLDS_SQL = f"""
WITH {CELLS_CTE}, {THRESHOLDS_CTE}
SELECT run_id, code, threshold, f1 FROM thr
"""

APPLY_PER_CODE_THRESHOLDS_SQL = f"""
WITH {CELLS_CTE}, {THRESHOLDS_CTE}
SELECT c.run_id, c.hadm_id,
       coalesce(list(c.code ORDER BY c.code) FILTER (WHERE c.score >= t.threshold), []::VARCHAR[])
         AS predicted_codes,
       coalesce(list(c.code ORDER BY c.code) FILTER (WHERE c.y = 1), []::VARCHAR[]) AS true_codes
FROM cells c JOIN thr t USING (run_id, code)
GROUP BY c.run_id, c.hadm_id
"""

DECODE_RUN_PREDICTIONS_SQL = f"""
WITH {CELLS_CTE}, {LABELS_CTE},
scored AS (SELECT DISTINCT run_id, hadm_id FROM cells),
grid AS (SELECT s.run_id, s.hadm_id, l.code, l.label_idx, r.threshold, x.score, x.y
         FROM scored s JOIN labels l USING (run_id) JOIN model_runs r USING (run_id)
         LEFT JOIN cells x ON x.run_id = s.run_id AND x.hadm_id = s.hadm_id AND x.code = l.code),
lists AS (
    SELECT run_id, hadm_id, list(score ORDER BY label_idx) AS probabilities,
           coalesce(list(code ORDER BY label_idx) FILTER (WHERE score > threshold), []::VARCHAR[])
             AS predicted_codes,
           coalesce(list(code ORDER BY label_idx) FILTER (WHERE y = 1), []::VARCHAR[]) AS true_codes
    FROM grid GROUP BY run_id, hadm_id)
SELECT run_id, hadm_id, probabilities, predicted_codes, true_codes,
       predicted_codes = true_codes AS subset_correct
FROM lists
"""

SELECT_BEST_RUN_SQL = f"""
WITH {RUN_CUT_CTE}, {COUNTS_CTE}, {LABELS_CTE},
means AS (SELECT l.run_id, avg(coalesce(p.f1, 0.0)) AS f1_macro
          FROM labels l LEFT JOIN per_code p USING (run_id, code)
          WHERE l.run_id IN (SELECT run_id FROM cells) GROUP BY l.run_id)
SELECT run_id, f1_macro,
       (row_number() OVER (ORDER BY f1_macro DESC, run_id))::INTEGER AS rank,
       row_number() OVER (ORDER BY f1_macro DESC, run_id) = 1 AS is_best
FROM means
"""

EVALUATE_SCORING_RUN_SQL = f"""
WITH {RUN_CUT_CTE}, {COUNTS_CTE}, {LABELS_CTE}, {PAIR_AUC_CTE},
pooled AS (SELECT run_id, count_if(pred = 1 AND y = 1)::BIGINT AS tp,
                  count_if(pred = 1 AND y = 0)::BIGINT AS fp,
                  count_if(pred = 0 AND y = 1)::BIGINT AS fn,
                  count_if(pred = 0 AND y = 0)::BIGINT AS tn,
                  avg(-(y * ln(least(greatest(score, 1e-15), 1 - 1e-15))
                        + (1 - y) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS loss
           FROM c GROUP BY run_id),
per_sample AS (SELECT run_id, hadm_id, bool_and(pred = y) AS ok FROM c GROUP BY run_id, hadm_id),
subset AS (SELECT run_id, count(*)::BIGINT AS samples, avg(ok::INTEGER)::DOUBLE AS subset_accuracy
           FROM per_sample GROUP BY run_id),
means AS (SELECT l.run_id, avg(coalesce(p.precision, 0.0)) AS mp, avg(coalesce(p.recall, 0.0)) AS mr,
                 avg(coalesce(p.f1, 0.0)) AS f1_macro, avg(coalesce(a.auc, 0.0)) AS auc
          FROM labels l LEFT JOIN per_code p USING (run_id, code)
          LEFT JOIN code_auc a USING (run_id, code) GROUP BY l.run_id)
SELECT s.run_id, s.samples, o.tp AS true_positives, o.fp AS false_positives,
       o.fn AS false_negatives, o.tn AS true_negatives,
       {_div('o.tp', 'o.tp + o.fp')} AS micro_precision, {_div('o.tp', 'o.tp + o.fn')} AS micro_recall,
       {_div('2 * o.tp', '2 * o.tp + o.fp + o.fn')} AS micro_f1,
       m.mp AS macro_precision, m.mr AS macro_recall, {_div('2 * m.mp * m.mr', 'm.mp + m.mr')} AS macro_f1,
       m.f1_macro, s.subset_accuracy, m.auc, o.loss
FROM subset s JOIN pooled o USING (run_id) LEFT JOIN means m USING (run_id)
"""

WRITE_EVALUATION_REPORT_SQL = f"""
WITH {RUN_CUT_CTE}, {COUNTS_CTE}, {LABELS_CTE}, {PAIR_AUC_CTE},
rows AS (SELECT l.run_id, l.label_idx, l.code, coalesce(p.prevalence, 0.0) AS prevalence,
                coalesce(p.precision, 0.0) AS precision, coalesce(p.recall, 0.0) AS recall,
                coalesce(p.f1, 0.0) AS f1, coalesce(a.auc, 0.0) AS auc
         FROM labels l LEFT JOIN per_code p USING (run_id, code)
         LEFT JOIN code_auc a USING (run_id, code))
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY prevalence DESC, label_idx))::INTEGER
          AS csv_rank
FROM rows
"""


# ------------------------------------------------------------------ jobs

def _cells(spark: SparkSession, source_dir: str, run_threshold: bool = False) -> DataFrame:
    runs = tables.runs(spark, source_dir) if run_threshold else None
    return ev.scored_cells(tables.scores(spark, source_dir), tables.diagnoses(spark, source_dir),
                           runs=runs, threshold=None if run_threshold else 0.5)


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.run_labels(tables.runs(spark, source_dir))


def confusion_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.confusion_counts(_cells(spark, source_dir))


def per_code_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.per_code_metrics(_cells(spark, source_dir))


def micro_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.micro_metrics(_cells(spark, source_dir)).select(
        "run_id", "micro_precision", "micro_recall", "micro_f1")


def macro_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.macro_metrics(_cells(spark, source_dir), _labels(spark, source_dir))


def subset_accuracy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.subset_accuracy(_cells(spark, source_dir))


def threshold_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.threshold_curve(_cells(spark, source_dir))


def roc_auc_per_code_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.roc_auc(_cells(spark, source_dir))


def approx_roc_auc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.approx_roc_auc(_cells(spark, source_dir))


def average_precision_per_code_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.average_precision(_cells(spark, source_dir))


def weighted_log_loss_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.weighted_log_loss(_cells(spark, source_dir))


def per_code_thresholds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.per_code_thresholds(_cells(spark, source_dir))


def apply_per_code_thresholds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    cells = _cells(spark, source_dir)
    return ev.decode_with_thresholds(cells, ev.per_code_thresholds(cells))


def decode_run_predictions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.decode_predictions(_cells(spark, source_dir), tables.runs(spark, source_dir))


def select_best_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.rank_runs(_cells(spark, source_dir, run_threshold=True), _labels(spark, source_dir))


def compare_runs_by_resampling_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether one run is better than another, or only luckier with its admissions."""
    return ev.compare_runs(_cells(spark, source_dir, run_threshold=True), _labels(spark, source_dir))


def evaluate_scoring_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-run summary; also writes the JSON report and the per-code CSV.

    The scored cells feed five metrics and two exports, so they are
    checkpointed once instead of re-deduplicated and re-joined each time."""
    checkpoint_root(spark)
    cells = _cells(spark, source_dir, run_threshold=True).checkpoint()
    labels = _labels(spark, source_dir)
    folder = work_folder(spark, "evaluation")
    summary_path = posixpath.join(folder, "summary")
    ev.evaluate(cells, labels).write.mode("overwrite").parquet(summary_path)
    summary = spark.read.parquet(summary_path)
    write_report(summary, ev.code_report(cells, labels), posixpath.join(folder, "report"))
    return summary


def write_evaluation_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-code report in label order; also writes the JSON and CSV exports."""
    checkpoint_root(spark)
    cells = _cells(spark, source_dir, run_threshold=True).checkpoint()
    labels = _labels(spark, source_dir)
    folder = work_folder(spark, "code-report")
    per_code_path = posixpath.join(folder, "per_code")
    ev.code_report(cells, labels).write.mode("overwrite").parquet(per_code_path)
    per_code = spark.read.parquet(per_code_path)
    write_report(ev.evaluate(cells, labels), per_code, posixpath.join(folder, "report"))
    return per_code.select("run_id", "label_idx", "code", "prevalence", "precision", "recall",
                           "f1", "auc", "csv_rank")
