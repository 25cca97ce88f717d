"""Groups of linked items: links within buckets, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notecoder.llm.tables import written

# Items that one comparison holds at a time, about; larger buckets are compared in parts.
CELL_ITEMS = 2048


def bucket_links(items: DataFrame, near: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 cell_items: int = CELL_ITEMS) -> DataFrame:
    """Links ``a, b`` between items of a bucket, enough to connect all that are near.

    ``items`` has ``bucket``, ``item`` (a long) and ``value`` (a number or an
    array), each item once a bucket.
    ``near(value, values)`` tells which of ``values`` are near ``value``. Buckets of any
    size are compared whole: a large one is split into parts, every pair of parts meets
    in a cell of its own, and a cell passes on a spanning forest, not all its pairs.
    """
    sizes = items.groupBy("bucket").count().where("count > 1")
    n = F.ceil(F.col("count") / cell_items)
    parts = items.join(sizes, "bucket").select(
        "bucket", "item", "value", F.pmod(F.xxhash64("item"), n).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("other"))
    cells = parts.groupBy("bucket", F.least("part", "other").alias("low"),
                          F.greatest("part", "other").alias("high")).agg(
        F.collect_list("item").alias("items"), F.collect_list("value").alias("values"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for ids, values in zip(batch["items"], batch["values"])
                     for pair in _forest(ids, values, near)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return cells.where(F.size("items") > 1).select("items", "values").mapInPandas(
        links, "a long, b long").distinct()


def _forest(ids: np.ndarray, values: np.ndarray, near: Callable) -> Iterator[tuple[int, int]]:
    """A link for each item that is reached from another one."""
    left = np.arange(len(ids))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            k = reached.pop()
            close = near(values[k], values[left])
            for other in left[close]:
                yield int(ids[k]), int(ids[other])
                reached.append(other)
            left = left[~close]


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest item that each linked item is connected to: ``item, component``.

    Each round links every item to the smallest of its neighbours, first from above
    and then from below, which keeps all connections and flattens them to stars. The
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("item"), F.least("a", "b").alias("to")).distinct(), "components")
    seen = None
    for _ in range(max_rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("item", "to").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select("item", F.col("to").alias("component")).unionByName(
                edges.select(F.col("to").alias("item"), F.col("to").alias("component")).distinct())
        seen = state
        both = edges.unionByName(edges.select(F.col("to").alias("item"), F.col("item").alias("to")))
        lowest = both.groupBy("item").agg(F.least("item", F.min("to")).alias("low"))
        large = both.where("to > item").join(lowest, "item").select(
            F.col("to").alias("item"), F.col("low").alias("to")).distinct()
        lowest = large.groupBy("item").agg(F.min("to").alias("low"))
        small = large.join(lowest, "item").select(
            F.explode(F.array(F.struct("item", F.col("low").alias("to")),
                              F.struct(F.col("to").alias("item"), F.col("low").alias("to")))).alias("e"))
        edges = written(small.select("e.item", "e.to").where("item <> to").distinct(), "components")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
