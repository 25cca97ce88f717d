"""Documents drawn by importance, so that the draw resembles a target collection.

Runs of words are features, hashed into buckets by their CRC-32. A bucket is worth more
the more frequent it is in the target than among the documents. A document's weight is
the sum over its features, and a random part for each document turns the highest scores
into a draw without replacement.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notecoder.llm.tables import written

BUCKETS = 10_000
MAX_WORDS = 1  # words in the longest feature
SHARE = 10  # per cent of the long enough documents that are drawn
MIN_WORDS = 20
SEED = 2024
# Features longer than this are few; a matrix of one row and thousands of columns is slow.
MATRIX_BYTES = 64
# Documents whose features are hashed together.
HASHED_ROWS = 500

# Everything but ASCII letters, digits and characters beyond ASCII separates words.
_SEPARATED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte, without the first and last inversion."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def crc32_all(features: list[bytes]) -> np.ndarray:
    """The unsigned CRC-32 of each feature.

    Features of equal length form a matrix with a row each, and one step updates the
    checksums of all its rows by one column.
    """
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    out = np.zeros(len(features), dtype=np.uint32)
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(sizes[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        size = int(sizes[rows[0]])
        if size > MATRIX_BYTES:
            out[rows] = [zlib.crc32(features[k]) for k in rows]
            continue
        matrix = np.frombuffer(b"".join([features[k] for k in rows]), np.uint8).reshape(len(rows), size)
        crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix.T:
            crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def features(text: str | None, max_words: int = MAX_WORDS) -> tuple[int, list[bytes]]:
    """The number of words and all runs of 1 to ``max_words`` of them, repeats included."""
    words = (text or "").encode("utf-8", "replace").translate(_SEPARATED).split(b" ")
    words = [w for w in words if w]
    runs = list(words)
    for n in range(2, max_words + 1):
        runs += [b" ".join(run) for run in zip(*(words[k:] for k in range(n)))]
    return len(words), runs


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for k in range(0, len(batch), HASHED_ROWS):
                found: Counter = Counter()
                for text in batch["text"].iloc[k:k + HASHED_ROWS]:
                    found.update(features(text, max_words)[1])
                at = crc32_all(list(found)) % np.uint32(buckets)
                total += np.bincount(at, np.fromiter(found.values(), float, len(found)), buckets).astype(np.int64)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and source."""
    n = len(source)
    total, wanted = int(source.sum()) + n, int(target.sum()) + n
    return np.array([math.floor(1000 * math.log((int(t) + 1) * total / ((int(s) + 1) * wanted)))
                     for s, t in zip(source, target)], dtype=np.int64)


def weights(docs: DataFrame, gain: np.ndarray, max_words: int = MAX_WORDS) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gain = shared.value
        for batch in batches:
            for k in range(0, len(batch), HASHED_ROWS):
                part = batch.iloc[k:k + HASHED_ROWS]
                found = [features(text, max_words) for text in part["text"]]
                distinct = list(set().union(*(runs for _, runs in found)))
                worth = dict(zip(distinct, gain[crc32_all(distinct) % np.uint32(len(gain))].tolist()))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64"), "n_words": [n for n, _ in found],
                    "n_features": [len(runs) for _, runs in found],
                    "weight": [sum(map(worth.__getitem__, runs)) for _, runs in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``rank``, from 1 in the given order; no task holds all of them.

    Rows are sorted by range, and each range counts on from those before it.
    """
    place = F.col("_place")
    held = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()), "ranking")
    part = F.shiftright(place, 33)
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_before"))
    # One row for each task that sorted.
    return held.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn(
        "rank", F.col("_before") + place.bitwiseAND((1 << 33) - 1) + 1).drop("_place", "_part", "_before")


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, min_words: int = MIN_WORDS,
             max_words: int = MAX_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``share`` per cent of the documents with ``min_words`` words or more.

    Returns ``doc_id, n_features, weight, score, rank`` for every document; ``rank`` is null
    where a document isn't drawn. Null texts have no words. Equal scores follow one
    another by id. A row that repeats an id counts again, and a null id, which comes
    last, draws as an empty one does. Other columns are ignored, and so are null target
    texts; without target texts only the rarity of features counts.
    """
    gain = gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                                1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((number + 0.5) / float(1 << 32))))
    scored = written(weights(docs, gain, max_words).withColumn("score", F.col("weight") + luck), "resampling")
    fits = F.col("n_words") >= min_words
    size = scored.where(fits).count() * share // 100
    drawn = ranked(scored.where(fits), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    columns = ["doc_id", "n_features", "weight", "score"]
    return drawn.select(*columns, F.when(F.col("rank") <= size, F.col("rank")).alias("rank")).unionByName(
        scored.where(~fits).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw the documents of ``source_dir`` that resemble its benchmark texts."""
    return resample(spark.read.parquet(f"{source_dir}/documents.parquet"),
                    spark.read.parquet(f"{source_dir}/benchmark.parquet"))
