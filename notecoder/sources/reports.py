"""Writers for evaluation reports and run manifests."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notecoder.sources.csv_io import WRITE_OPTIONS


def write_report(overall: DataFrame, per_code: DataFrame, path: str) -> dict[str, str]:
    """Write one JSON document per run, ``{run_id, overall, per_code[]}`` with the
    per-code part in label order, and a per-code CSV per run ordered by
    ``csv_rank`` (falling prevalence).  Both overwrite ``path``."""
    paths = {"json": posixpath.join(path, "report_json"), "csv": posixpath.join(path, "code_metrics_csv")}
    code_cols = [c for c in per_code.columns if c != "run_id"]
    nested = per_code.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct(*code_cols))).alias("per_code"))
    summary = overall.select("run_id", F.struct(*[c for c in overall.columns if c != "run_id"]).alias("overall"))
    summary.join(nested, "run_id", "left").write.mode("overwrite").json(paths["json"])
    (per_code.repartition("run_id").sortWithinPartitions("run_id", "csv_rank")
     .write.mode("overwrite").partitionBy("run_id").options(**WRITE_OPTIONS).csv(paths["csv"]))
    return paths
