"""Exact top-k neighbours by inner product, with columnar branch and bound.

Vectors are stored a dimension a row. Scores grow block by block of dimensions; what
the dimensions to come can add at most, by their lengths, rules out most candidates
early, and only the survivors are carried on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notecoder.llm.tables import written

DIMENSION_BLOCK = 16
QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
MOST_TASKS = 4096


def quantised(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null where one is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_scores(query: np.ndarray, columns: np.ndarray, masses: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of every vector that can be among the ``k`` best.

    ``columns`` holds the vectors' dimensions as rows, ``masses`` the squared length of
    each block of dimensions of each vector. Ties with the ``k``-th best are kept.
    """
    blocks = range(0, len(query), DIMENSION_BLOCK)
    weight = np.array([np.square(query[b:b + DIMENSION_BLOCK]).sum() for b in blocks])
    alive, score, left, ahead = np.arange(columns.shape[1]), np.zeros(columns.shape[1]), masses.sum(0), weight.sum()
    for b in np.argsort(-weight, kind="stable"):
        rows = slice(b * DIMENSION_BLOCK, (b + 1) * DIMENSION_BLOCK)
        whole = len(alive) == columns.shape[1]
        score = score + query[rows] @ (columns[rows] if whole else columns[rows][:, alive])
        left, ahead = left - (masses[b] if whole else masses[b, alive]), ahead - weight[b]
        if len(alive) > k:
            # Rounding never hides a candidate: bounds are widened a little.
            reach = np.sqrt(np.maximum(left, 0) * max(ahead, 0)) * (1 + 1e-9) + 1e-6 * (ahead > 0)
            worst = score - reach
            keep = score + reach >= np.partition(worst, -k)[-k]
            alive, score, left = alive[keep], score[keep], left[keep]
    return alive, score


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``id`` and ``vector``, an array of whole numbers, each below 2^20 in
    size so that scores are exact. Returns ``query_id, rank, id, score``; ties go to
    the smaller id. A query doesn't find vectors with its own id, and only vectors of
    its own length. Rows whose vector is null or empty take no part. Repeated rows of
    ``vectors`` are each found; a query that is repeated is asked once.

    Every block of queries meets every block of vectors in a task. Both sides are
    shuffled: copies of even a few queries, one for each block of vectors, may be too
    much for the driver to broadcast.
    """
    usable = F.col("id").isNotNull() & (F.size(F.coalesce("vector", F.array())) > 0)
    asked = queries.where(usable).groupBy(F.col("id").alias("id")).agg(F.min("vector").alias("vector"))
    sides = []
    for side, rows, size in (("query", asked, QUERY_BLOCK), ("vector", vectors.where(usable), VECTOR_BLOCK)):
        rows = written(rows.select("id", "vector", F.size("vector").alias("length")), "nearest")
        blocks = -(-rows.count() // size) or 1
        packed = rows.groupBy("length", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(f"{side}_block")).agg(
            F.collect_list("id").alias(f"{side}_ids"), F.flatten(F.collect_list("vector")).alias(f"{side}_values"))
        sides.append((packed, f"{side}_block", blocks))
    (asked, own, n_own), (stored, other, n_other) = sides
    pair, tasks = ["length", own, other], min(2 * n_own * n_other, MOST_TASKS)
    asked = asked.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).repartition(tasks, *pair)
    stored = stored.withColumn(own, F.explode(F.sequence(F.lit(0), F.lit(n_own - 1)))).repartition(tasks, *pair)
    pairs = asked.join(stored.hint("merge"), pair)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = row.vector_ids
                order = np.argsort(ids, kind="stable")
                ids = ids[order]
                columns = np.ascontiguousarray(row.vector_values.reshape(-1, row.length)[order].T, dtype=np.float64)
                masses = np.add.reduceat(np.square(columns), np.arange(0, row.length, DIMENSION_BLOCK))
                found = []
                for query_id, query in zip(row.query_ids, row.query_values.reshape(-1, row.length)):
                    # One more than asked for each row that has the query's own id.
                    own = np.searchsorted(ids, query_id, "right") - np.searchsorted(ids, query_id)
                    at, score = top_scores(query.astype(np.float64), columns, masses, k + int(own))
                    at, score = at[ids[at] != query_id], score[ids[at] != query_id]
                    best = np.lexsort((ids[at], -score))[:k]
                    found.append(pd.DataFrame({"query_id": query_id, "id": ids[at[best]],
                                               "score": score[best].astype(np.int64)}))
                yield pd.concat(found)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.select("length", "query_ids", "query_values", "vector_ids", "vector_values")
            .mapInPandas(search, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings_job(spark: SparkSession, source_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of every ``every``-th one, among all of ``source_dir``."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    found = nearest(rows, rows.where(F.col("id") % every == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
