"""Token ids of a corpus on disk, with random access to every token.

Ids are stored as directly addressable codes. Each id is split into 8-bit levels:
the first level holds the low byte of every id, a bitmap says which ids go on, and
the next level holds the next byte of those alone. A directory of bit counts finds
the place in the next level, so any token is read with one look a level, without
decoding what lies around it.

A store is a Parquet table with one row for each shard of consecutive documents.
Spark writes and commits it, so it can live wherever Spark can write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notecoder.llm.tokens import encoder, read_definition, tokenizer_path
from notecoder.session import work_folder

SHARD_TOKENS = 1 << 17
# Bits between two entries of the rank directory.
RANK_BITS = 512

_SHARD = ("part long, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "levels array<binary>, bitmaps array<binary>, ranks array<binary>")


class TokenCodes:
    """Ids as directly addressable codes: byte levels, bitmaps and rank directories."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.bitmaps = [np.frombuffer(x, np.uint8) for x in bitmaps]
        self.ranks = [np.frombuffer(x, "<u8") for x in ranks]

    @staticmethod
    def build(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """The levels, bitmaps and rank directories of unsigned 32-bit ``ids``."""
        levels, bitmaps, ranks = [], [], []
        while True:
            levels.append(ids.view(np.uint8)[::4].tobytes())
            more = ids > 0xFF
            if not more.any():
                return levels, bitmaps, ranks
            bits = np.packbits(more, bitorder="little")
            blocks = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BITS // 8),
                                     dtype=np.uint64)
            bitmaps.append(bits.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype("<u8").tobytes())
            ids = ids[more] >> np.uint32(8)

    def __getitem__(self, at: int) -> int:
        """The id at one place."""
        value = 0
        for k, level in enumerate(self.levels):
            value |= int(level[at]) << (8 * k)
            if k == len(self.bitmaps) or not self.bitmaps[k][at >> 3] >> (at & 7) & 1:
                return value
            block = at // RANK_BITS
            bits = self.bitmaps[k][block * RANK_BITS // 8:(at >> 3) + 1]
            after = int(bits[-1]) >> (at & 7)
            at = int(self.ranks[k][block]) + int(np.bitwise_count(bits).sum()) - after.bit_count()
        return value

    def all(self) -> np.ndarray:
        """All ids, as little-endian unsigned 32-bit integers."""
        ids = self.levels[-1].astype("<u4")
        for level, bits in zip(self.levels[-2::-1], self.bitmaps[::-1]):
            lower = level.astype("<u4")
            lower[np.unpackbits(bits, count=len(level), bitorder="little").view(bool)] |= ids << 8
            ids = lower
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all ``docs`` to ``path`` in ascending order of ``doc_id``.

    Every document ends with an end id; null texts count as empty. A shard holds whole
    documents, as many as reach ``shard_tokens``. Rows that repeat an id are written
    one after the other, by text; a null id comes first.
    """
    definition = read_definition(tokenizer)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder(definition).encode, TaskContext.get().partitionId()
        doc_ids, ids, size, before = [], [], 0, 0

        def shard() -> pd.DataFrame:
            whole = np.frombuffer(b"".join(ids), "<u4")
            return pd.DataFrame([(part, before, len(whole), doc_ids, [len(x) // 4 for x in ids],
                                  *TokenCodes.build(whole))],
                                columns=[c.split()[0] for c in _SHARD.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ids.append(encode(text))
                size += len(ids[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    doc_ids, ids, size, before = [], [], 0, before + size
        if ids:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(shards, _SHARD).write.option("compression", "none").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a store, with ``start``: the tokens in all shards before each."""
    shards = spark.read.schema(_SHARD).parquet(path)
    # One row for each task that wrote: ``before`` already counts within a task.
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    return shards.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("before"))


def stored_documents(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Read a store back: ``doc_id, start, n_tokens, ids_crc32`` and on request ``ids``."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                raw = memoryview(TokenCodes(row.levels, row.bitmaps, row.ranks).all().tobytes())
                ends = np.cumsum(row.doc_tokens)
                parts = [raw[4 * (end - n):4 * end] for end, n in zip(ends, row.doc_tokens)]
                out = {"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + ends - row.doc_tokens,
                       "n_tokens": row.doc_tokens, "ids_crc32": [zlib.crc32(p) for p in parts]}
                yield pd.DataFrame(out | ({"ids": [bytes(p) for p in parts]} if keep_ids else {}))

    return read_shards(spark, path).mapInPandas(
        split, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids)


def store_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents of ``source_dir`` and read them back."""
    path = work_folder(spark, "token-store")
    write_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), path, tokenizer_path())
    return stored_documents(spark, path)
