"""Join helpers: size-checked broadcasts and salted joins for hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` holds at most ``max_rows``.

    Beyond the limit the frame is returned unchanged and the planner picks a
    shuffle join, so the broadcast never grows with the data.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def salted_join(big: DataFrame, small: DataFrame, on: str, salt_buckets: int = 16,
                how: str = "inner") -> DataFrame:
    """Join on a key whose hot values could hold a large share of ``big``.

    Each ``big`` row gets a salt from a hash of all its columns and ``small``
    is replicated once per salt, so one hot key spreads over ``salt_buckets``
    tasks instead of one.
    """
    salted_big = big.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)))
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, [on, "_salt"], how).drop("_salt")


def spread_for_cpu(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when its scan yields fewer partitions
    than the cluster has cores, so CPU-heavy row work (regexes, tokenizing)
    uses every core.  Large inputs already have more splits than cores and
    pass through unchanged, so no shuffle is added at scale."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
