"""Near copies of documents by SimHash and covering locality-sensitive hashing.

Two documents are linked when their 64-bit fingerprints differ in few bits. Structured
bit masks find the links: however three differing bits lie, one of the fifteen masks
leaves all of them out, so every linked pair shares a bucket in some table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.llm.graph import bucket_links, components
from notecoder.llm.tables import first_rows, keyed, written

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, as an unsigned number.

    A-Z are lower-cased and words split at ASCII white space. Repeated shingles count
    each time. A text with fewer words is one shingle; without words it is 0. A bit is
    1 if it is set in over half of the shingles' hashes.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 14):
        end = min(start + (1 << 14), n)
        runs = zip(*(words[start + k:end + k] for k in range(min(shingle_words, len(words)))))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Masks of which one at least leaves out any ``radius`` bits.

    Every bit gets a non-zero vector of ``radius + 1`` binary digits, and every such
    vector a mask with the bits whose vectors have an odd product with it. For any
    ``radius`` bits some non-zero vector has an even product with all of theirs.
    """
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << bit for bit in range(bits) if (mask & (bit % vectors + 1)).bit_count() & 1)
            for mask in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents that chains of near fingerprints connect.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id in the group. Null texts count as empty; documents without words
    have fingerprint 0 and are linked like others. Rows that repeat an id are each
    returned. Null ids never name a group unless all its ids are null.
    """

    @F.pandas_udf("long")
    def hashed(text: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle_words)) for t in text], dtype="int64")

    prints = written(docs.select(F.col("doc_id").cast("long"),
                                 hashed(F.coalesce("text", F.lit(""))).alias("item")), "simhash")
    # From here on each different fingerprint counts once, however many copies it has.
    distinct = written(prints.groupBy("item").agg(F.min("doc_id").alias("first_id")), "simhash")
    tables = F.explode(F.array(*[
        F.struct(F.lit(k).alias("table"), F.col("item").bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for k, mask in enumerate(covering_masks(max_distance))]))
    links = bucket_links(
        distinct.select("item", tables.alias("bucket")).withColumn("value", F.col("item")),
        lambda value, values: np.bitwise_count((value ^ values).view(np.uint64)) <= max_distance)
    grouped = distinct.join(components(links), "item", "left").select(
        "item", "first_id", F.coalesce("component", "item").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("item", "component_id")
    return prints.join(named, "item").select(
        "doc_id", F.lower(F.lpad(F.hex("item"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, columns unchanged.

    The row with the smallest id stays. Ids may be null or stand on several texts.
    """
    rows = keyed(docs, "simhash")
    groups = near_copies(rows.select(F.col("_row").alias("doc_id"), "_doc.text")).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    return first_rows(rows, groups)


def near_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among all documents of ``source_dir``."""
    return near_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
