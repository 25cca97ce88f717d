"""Raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it wrote, and all but the last
return documents with the same columns:

1. drop documents whose language can't be told,
2. keep one of each group of exact copies,
3. keep one of each group of near copies,
4. mix the sources to their target shares of words,
5. pack the token ids into sequences of 2,048.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notecoder.llm.copies import drop_copies
from notecoder.llm.langid import drop_unknown
from notecoder.llm.mixing import mixed_documents
from notecoder.llm.packing import pack, sequences
from notecoder.llm.simhash import drop_near_copies
from notecoder.llm.tables import written
from notecoder.llm.tokens import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_unknown(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row a sequence: ``sequence_id, n_tokens, doc_ids, ids``."""
    return sequences(pack(docs, tokenizer_path(), keep_ids=True, cache_size=150_000))


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
