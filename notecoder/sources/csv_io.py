"""CSV sources and sinks for the notes, diagnoses and dictionary exports.

Note text spans lines and holds quotes, and inner quotes are doubled. Codes such as
``0389`` are read as strings, never inferred, and columns are bound by header name,
ignoring case.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notecoder.sources.tables import (DIAGNOSIS_SCHEMA, DICTIONARY_SCHEMA, NOTE_SCHEMA,
                                      conform)

# How one record is parsed. An unquoted empty field is null, a quoted one an empty string.
RECORD_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\x01",
    "emptyValue": "",
    "maxCharsPerColumn": "-1",
    "maxColumns": "100000",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Every column of headed CSV files as a string; many tasks read one large file.

    A line break may be part of a quoted field, so a byte range alone doesn't tell where its
    first record starts. The quotes in all ranges before it do: they are counted first. Gzip
    files are read too, each by one task, since they can't be entered in the middle.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # One row for each byte range.
    ranges = lines.withColumn("line", F.monotonically_increasing_id()).groupBy("file", "block").agg(
        F.sum(quotes).alias("quotes"), F.min_by("value", "line").alias("first")).orderBy("file", "block").collect()
    inside, starts, headers, quoted = {}, set(), {}, False
    for row in ranges:
        if row["file"] not in headers:
            headers[row["file"]], quoted = row["first"].removeprefix("\ufeff").removesuffix("\r"), False
            starts.add((row["file"], row["block"]))
        inside[row["file"], row["block"]] = quoted
        quoted ^= bool(row["quotes"] % 2)
    if not headers:
        raise ValueError(f"no header in {path}")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, opened, out, skip = None, [], False, [], False

        def close(kind: str) -> None:
            nonlocal skip
            if held and not skip:
                out.append((*place, kind, "\n".join(held)))
            skip = False
            held.clear()

        for batch in batches:
            for value, file, block in zip(batch["value"], batch["file"], batch["block"]):
                if (file, block) != place:
                    close("head" if kind == "whole" else "middle") if place else None
                    place, skip = (file, block), (file, block) in starts
                    opened = inside[place]
                    kind = "tail" if opened else "whole"
                held.append(value)
                opened ^= value.count('"') % 2 == 1
                if not opened:
                    close(kind)
                    kind = "whole"
            yield pd.DataFrame(out, columns=["file", "block", "kind", "record"])
            out.clear()
        if held:
            close("head" if kind == "whole" else "middle")
            yield pd.DataFrame(out, columns=["file", "block", "kind", "record"])

    found = lines.mapInPandas(records, "file string, block long, kind string, record string")
    # Records that cross ranges, at most two pieces for each range. A tail comes before a head.
    pieces = found.where("kind <> 'whole'").withColumn("order", F.struct("block", (F.col("kind") == "head").alias("last")))
    upto = Window.partitionBy("file").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    joined = pieces.withColumn("n", F.sum((F.col("kind") == "head").cast("int")).over(upto)).groupBy("file", "n").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("order", "record"))), lambda p: p["record"]), "\n").alias("record"))
    rows = found.where("kind = 'whole'").select("file", "record").unionByName(joined.select("file", "record"))
    rows = rows.select("file", F.regexp_replace("record", "\r\\z", "").alias("record")).where("record <> ''")
    parsed = []
    for header in dict.fromkeys(headers.values()):
        names = next(csv.reader([header]))
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        own = [file for file, h in headers.items() if h == header]
        part = rows if len(own) == len(headers) else rows.where(F.col("file").isin(own))
        parsed.append(part.select(F.from_csv("record", schema.toDDL(), RECORD_OPTIONS).alias("r")).select("r.*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parsed)


def read_notes(spark: SparkSession, path: str) -> DataFrame:
    """Notes CSV, whose text spans lines, cast to the notes schema.

    Columns missing from the file (such as ``storetime``) are added as nulls.
    """
    return conform(_with_missing(read_csv_strings(spark, path), NOTE_SCHEMA), NOTE_SCHEMA)


def read_diagnoses(spark: SparkSession, path: str) -> DataFrame:
    return conform(_with_missing(read_csv_strings(spark, path), DIAGNOSIS_SCHEMA), DIAGNOSIS_SCHEMA)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return conform(_with_missing(read_csv_strings(spark, path), DICTIONARY_SCHEMA), DICTIONARY_SCHEMA)


def write_dataset(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Overwrite ``path`` with a headed CSV (no index) or Parquet dataset."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**WRITE_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def _with_missing(df: DataFrame, schema) -> DataFrame:
    have = {c.lower() for c in df.columns}
    for field in schema.fields:
        if field.name.lower() not in have:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df
