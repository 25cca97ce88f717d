"""Repeatable sampling and train/validation splits keyed by hashes.

Membership depends only on a seeded md5 of the key, never on partitioning or
row order.  The exact-size split needs the ``k`` smallest hashes without a
global sort: rows are counted per 4-hex-digit hash prefix (at most 65,536
groups, the only data that is broadcast), the prefix holding the cut-off is
found from running counts, and only rows of that one prefix are ranked.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecoder.functions.keys import hash_prefix_value, seeded_hash

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
PREFIX_DIGITS = 4


def exact_count(n: int, fraction: float) -> int:
    """``ceil(n * fraction)`` computed without floating-point error."""
    return math.ceil(Fraction(str(fraction)) * n)


def smallest_hash_split(df: DataFrame, fraction: float = 0.1, seed: int = 42,
                        key: str = "sample_id", label_col: str = "split",
                        take: int | None = None) -> DataFrame:
    """Mark the ``ceil(N * fraction)`` rows with the smallest ``md5('<seed>:' + key)``
    as validation and the rest as training. ``take`` gives their number instead."""
    take = exact_count(df.count(), fraction) if take is None else take
    hashed = df.withColumn("_h", seeded_hash(key, seed)).withColumn(
        "_p", F.substring("_h", 1, PREFIX_DIGITS))
    counts = hashed.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    quota = counts.select(
        "_p", "_n",
        F.greatest(F.least(F.lit(take) - F.coalesce(F.sum("_n").over(before), F.lit(0)), F.col("_n")),
                   F.lit(0)).alias("_q"))
    marked = hashed.join(F.broadcast(quota), "_p")
    settled = marked.where((F.col("_q") == 0) | (F.col("_q") == F.col("_n"))).withColumn(
        label_col, F.when(F.col("_q") == 0, F.lit(TRAIN)).otherwise(F.lit(VALIDATION)))
    boundary = marked.where((F.col("_q") > 0) & (F.col("_q") < F.col("_n")))
    rank = F.row_number().over(Window.partitionBy("_p").orderBy("_h", key))
    ranked = boundary.withColumn(label_col, F.when(rank <= F.col("_q"), F.lit(VALIDATION))
                                 .otherwise(F.lit(TRAIN)))
    return settled.unionByName(ranked).drop("_h", "_p", "_n", "_q")


def without_test_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42,
                      key: str = "sample_id") -> tuple[DataFrame, DataFrame]:
    """``df`` without the ``ceil(N * fraction)`` rows with the largest hashes, and those rows."""
    n = df.count()
    marked = smallest_hash_split(df, seed=seed, key=key, label_col="_part", take=n - exact_count(n, fraction))
    return (marked.where(F.col("_part") == VALIDATION).drop("_part"),
            marked.where(F.col("_part") == TRAIN).drop("_part"))


def threshold_split(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = "subject_id",
                    label_col: str = "split") -> DataFrame:
    """Validation when the first eight hex digits of ``md5('<seed>:' + key)`` fall
    below ``fraction * 2**32``; approximate size, no counting, no shuffle."""
    value = hash_prefix_value(seeded_hash(key, seed), 8)
    return df.withColumn(label_col, F.when(value < F.lit(fraction * 2 ** 32), F.lit(VALIDATION))
                         .otherwise(F.lit(TRAIN)))


def sample_rows(df: DataFrame, n: int = 3000, seed: int = 42, key: str = "sample_id") -> DataFrame:
    """Exactly ``n`` rows (all when fewer) with the smallest seeded hashes."""
    return (df.withColumn("_h", seeded_hash(key, seed)).orderBy("_h", key).limit(n).drop("_h"))
