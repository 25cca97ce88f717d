"""Exact copies of documents, found by sorting their normalised content.

Texts are equal when they are identical after all white space is deleted.
Sampled splitters deal the normalised texts out by range, every task sorts its
range on disk, and equal texts then stand next to each other, where they are
compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.llm.tables import first_rows, keyed, written
from notecoder.operators.joins import broadcast_if_small

# Copies that are held back, as ids only, before their run is handed on in parts.
RUN_ROWS = 100_000
# Characters of a text that splitters hold.
LEAD_CHARS = 64

_PLACED = ("doc_id long, head_id long, head_chars long, run_rows long, whole boolean, "
           "text_sha256 string")


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by content to rows that name the head of their run of equal texts.

    ``whole`` is false where the run may go on elsewhere: in the first and last
    run of a partition, and in runs handed on in parts.
    """
    text, ids, head, cut = None, [], None, True
    done: list[tuple] = []

    def close(whole: bool) -> None:
        if ids:
            digest = hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
            done.extend((i, *head, len(ids), whole, digest) for i in ids)
            ids.clear()

    for batch in batches:
        for doc_id, chars, content in zip(batch["doc_id"], batch["n_chars"], batch["content"]):
            if content != text:
                close(not cut)
                cut = text is None
                text = content
            elif len(ids) >= RUN_ROWS:
                close(False)
                cut = True
            if not ids:
                head = (doc_id, chars)
            ids.append(doc_id)
        if done:
            yield pd.DataFrame(done, columns=["doc_id", "head_id", "head_chars", "run_rows",
                                              "whole", "text_sha256"])
            done.clear()
    close(False)
    if done:
        yield pd.DataFrame(done, columns=["doc_id", "head_id", "head_chars", "run_rows",
                                          "whole", "text_sha256"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name, for every document, the copy that stays.

    Of equal texts the one with the most code points in its original form stays,
    then the one with the smallest id. The id and the length are part of the sort
    key, so splitters also cut through a group of copies that holds a large share
    of all rows. What a splitter has cut is put together again by digest: two runs
    a partition at most, and long runs.

    Null texts count as empty, and empty texts are copies of one another. Rows that
    repeat both id and text are one document, and all of them are ``kept`` if it
    stays. A null id comes last among equals. Other columns are ignored; an empty
    table gives an empty one.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.length(text).cast("long").alias("n_chars"),
        F.translate(text, " \t\n\x0b\f\r", "").alias("content")
    ).withColumns({"lead": F.left("content", F.lit(LEAD_CHARS)), "hash": F.xxhash64("content")})
    # Splitters go through the driver, so they hold the start and a hash of a text.
    first, last = [F.col("lead"), F.col("hash")], [F.col("n_chars").desc(), F.col("doc_id").asc_nulls_last()]
    placed = written(rows.repartitionByRange(*first, *last)
                     .sortWithinPartitions(*first, "content", *last)
                     .select("doc_id", "n_chars", "content").mapInPandas(_runs, _PLACED), "copies")
    groups = placed.where(~F.col("whole")).groupBy("text_sha256").agg(
        F.min(F.struct(-F.col("head_chars"), F.col("head_id").isNull(),
                       F.col("head_id").alias("id"))).alias("best"),
        F.count("*").alias("size"))
    groups = groups.select(F.col("text_sha256").alias("_sha"), F.col("best.id").alias("_keep"), "size")
    # A group here was cut by a splitter or is very long: there are few.
    groups = broadcast_if_small(groups)
    joined = placed.join(groups, (placed["text_sha256"] == groups["_sha"]) & ~placed["whole"], "left")
    keep = F.when(F.col("whole"), F.col("head_id")).otherwise(F.col("_keep"))
    return joined.select(
        "doc_id", keep.alias("keep_id"),
        F.when(F.col("whole"), F.col("run_rows")).otherwise(F.col("size")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row also has, columns unchanged.

    Of each group one row stays, the one that ``exact_copies`` names. Ids may be null or
    stand on several texts.
    """
    rows = keyed(docs, "copies")
    groups = exact_copies(rows.select(F.col("_row").alias("doc_id"), "_doc.text")).select(
        F.col("doc_id").alias("_row"), F.col("keep_id").alias("_group"))
    return first_rows(rows, groups, (-F.length(F.coalesce("_doc.text", F.lit("")))).alias("_longest"))


def exact_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies among all documents of ``source_dir``."""
    return exact_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
