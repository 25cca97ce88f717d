"""Deterministic keys and hashes that replace row positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_id(subject_id="subject_id", hadm_id="hadm_id",
              snippet="summary_snippet") -> Column:
    """Lower-case hex md5 of ``subject_id:hadm_id:summary_snippet``."""
    return F.md5(F.concat_ws(":", F.col(subject_id).cast("string"),
                             F.col(hadm_id).cast("string"), F.col(snippet)))


def seeded_hash(key, seed: int = 42) -> Column:
    """Hex md5 of ``'<seed>:' + key``; orders rows repeatably for splits."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def hash_prefix_value(hex_hash: Column, digits: int = 8) -> Column:
    """The first ``digits`` hex digits of a hash read as an unsigned integer."""
    return F.conv(F.substring(hex_hash, 1, digits), 16, 10).cast("long")
