"""Tables between the steps of a job, and words as all jobs count them."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notecoder.operators.joins import broadcast_if_small
from notecoder.session import written

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of earlier steps that wrote no table, such as counts.

    It deletes them once the driver has collected the garbage of those steps, which may
    otherwise not happen before a long job has filled the disks.
    """
    gc.collect()
    spark._jvm.System.gc()


def keyed(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` as ``_row``, a key for each row, and ``_doc``, its columns.

    Ids may be null or repeated, and the columns may have any names. Rows of a Parquet table
    that was just read are known by their file and their place in it. Any other table is
    written first, so that its keys stay the same.
    """
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        return written(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_doc")), name)
    path, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    # One row for each file.
    files = written(docs.select(path.alias("_file")).distinct().select(
        "_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_number")), name)
    return docs.select(path.alias("_file"), place.alias("_place"), F.struct("*").alias("_doc")).join(
        broadcast_if_small(files), "_file").select((F.shiftleft("_number", 33) + F.col("_place")).alias("_row"), "_doc")


def first_rows(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The first of the keyed ``rows`` in each group, by ``order`` and then by id.

    ``groups`` has ``_row`` and ``_group``. Null ids come last. The columns are those that
    were keyed.
    """
    doc_id = F.col("_doc.doc_id")
    stay = rows.select("_row", F.struct(*order, doc_id.isNull().alias("_null"), doc_id.alias("_id"), "_row").alias("_place")
                       ).join(groups, "_row").groupBy("_group").agg(F.min("_place").alias("_first"))
    return rows.join(stay.select(F.col("_first._row").alias("_row")), "_row", "left_semi").select("_doc.*")


def word_count(text: Column) -> Column:
    """Words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: str, order: str, value: Column, name: str,
                  buckets: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group follow one another by a hash of ``order``, then by ``order``.
    Sums over hash buckets come first, so no task holds a whole group, however
    large. ``group`` is never null. ``df`` is read twice and must give the same rows
    both times.
    """
    rows = df.withColumns({"_value": value,
                           "_bucket": F.pmod(F.xxhash64(order), F.lit(buckets))})
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum")).select(
        group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(ahead, [group, "_bucket"])
            .withColumn(name, F.col("_ahead") + F.col("_within"))
            .drop("_value", "_bucket", "_ahead", "_within"))


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], size: str, parts: int = 1000) -> DataFrame:
    """Inner join of written ``rows`` with one row of ``facts`` for each key.

    ``size`` is the fact that counts a key's rows. Keys that hold over ``1 / parts`` of all
    rows, fewer than ``parts`` of them, reach every task instead of sending their rows to one.
    """
    hot = F.col(size) > rows.count() // parts
    many = F.broadcast(facts.where(hot))
    return rows.join(many, keys).unionByName(
        rows.join(many.select(*keys), keys, "left_anti").join(facts.where(~hot), keys))
