"""MLlib vectors as plain SQL values, without a Python round trip.

A vector is stored as ``struct<type, size, indices, values>``, whose arrays
every SQL function understands.  A dense vector has no indices, so they are
generated from the value positions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_struct(vector) -> Column:
    """``struct<type, size, indices, values>`` of an MLlib vector column."""
    return F.unwrap_udt(vector)


def vector_entries(vector) -> Column:
    """The vector's stored entries as ``array<struct<index int, value double>>``."""
    s = vector_struct(vector)
    dense_idx = F.sequence(F.lit(0), F.size(s["values"]) - 1)
    idx = F.when(s["type"] == 0, s["indices"]).otherwise(
        F.when(F.size(s["values"]) > 0, dense_idx).otherwise(F.array().cast("array<int>")))
    return F.arrays_zip(idx.alias("index"), s["values"].alias("value"))
