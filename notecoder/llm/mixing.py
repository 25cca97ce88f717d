"""A training mix in which every source has its target share of the words.

The words of each source are laid end to end and cut into blocks of fixed length.
Output shards draw how many blocks they take of each source, a source's blocks come
in a new pseudorandom order each time round, and blocks are joined by their index.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.llm.tables import WORD, keyed, running_total, word_count, written

BLOCK_WORDS = 128
OUTPUT_SHARDS = 256
MAX_REPEATS = 3
SEED = 17


def source_targets(sizes: list[int], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take of each source, given the words each has.

    Sources weigh 1, 2, 3, 1, ... in the order given and share all words. A target
    stops at ``max_repeats`` times the source's size; what is over goes to the
    others by weight, until none is above.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), sum(sizes)
    while open_:
        share = Fraction(left, sum(k % 3 + 1 for k in open_))
        over = {k for k in open_ if share * (k % 3 + 1) > max_repeats * sizes[k]}
        if not over:
            return [float(share * (k % 3 + 1)) if k in open_ else t for k, t in enumerate(targets)]
        for k in over:
            targets[k] = float(max_repeats * sizes[k])
            left -= max_repeats * sizes[k]
        open_ -= over
    return targets


def draw_shards(quotas: list[int], shards: int = OUTPUT_SHARDS, seed: int = SEED) -> np.ndarray:
    """Blocks of each source in each output shard, a row a shard.

    A shard draws from a multinomial whose shares are the blocks that each source
    still has to give, so the totals are the quotas.
    """
    left, rng, drawn = np.array(quotas, dtype=np.int64), np.random.default_rng(seed), []
    size = -(-int(left.sum()) // shards)
    while left.sum() > size:
        drawn.append(np.minimum(rng.multinomial(size, left / left.sum()), left))
        left = left - drawn[-1]
    return np.array([*drawn, left])


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` takes each ``index``.

    Four rounds of a Feistel network over the next even power of two; what falls
    outside the range goes round again.
    """
    half = np.maximum((np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2, 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, limit, key = index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        low, high = value[todo] & mask[todo], value[todo] >> half[todo]
        for turn in range(4):
            mixed = (low + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            low, high = high ^ ((mixed >> np.uint64(32)) & mask[todo]), low
        value[todo] = (high << half[todo]) | low
        todo = todo[value[todo] >= limit[todo]]
    return value.astype(np.int64)


def _sources(sized: DataFrame, block_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and how many blocks each shard takes of each.

    One row for each source reaches the driver.
    """
    found = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sources, quotas = [], []
    for k, (row, target) in enumerate(zip(found, source_targets([r["words"] for r in found]))):
        words, blocks = row["words"], -(-row["words"] // block_words)
        rounds, rest = divmod(round(target), words) if words else (0, 0)
        quotas.append(rounds * blocks + -(-rest // block_words))
        # The last block of a source is taken in part, so that the target is met.
        last = rest % block_words or block_words
        sources.append((k, row["source"], words, target, blocks, quotas[-1], last))
    spark = sized.sparkSession
    drawn = draw_shards(quotas, seed=seed) if quotas else np.zeros((0, 0), dtype=np.int64)
    first = np.cumsum(drawn, axis=0) - drawn
    shards = [(s, k, int(first[s, k]), int(drawn[s, k])) for s, k in np.argwhere(drawn).tolist()]
    return (spark.createDataFrame(sources, "source_id long, source string, source_size long, "
                                  "target double, blocks long, quota long, last_words long"),
            spark.createDataFrame(shards, "shard long, source_id long, first long, n long"))


def _slots(shards: DataFrame, sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """A row for each block of the mix: where it stands, and which block it is."""

    @F.pandas_udf("long")
    def block_at(turn: pd.Series, blocks: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(turn.to_numpy() % blocks.to_numpy(), blocks.to_numpy(), key.to_numpy()))

    run = 1 << 14
    runs = shards.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(run)))
                         .alias("run")).repartition("shard", "source_id", "run")
    turns = runs.select("shard", "source_id", F.explode(F.sequence(
        F.col("first") + F.col("run"), F.col("first") + F.least(F.col("run") + run, F.col("n")) - 1))
        .alias("turn")).join(F.broadcast(sources), "source_id")
    epoch = F.floor(F.col("turn") / F.col("blocks"))
    return turns.select(
        "shard", "source_id", "turn", epoch.alias("epoch"),
        block_at("turn", "blocks", F.abs(F.xxhash64(F.lit(seed), "source_id", epoch))).alias("block"),
        F.when(F.col("turn") == F.col("quota") - 1, F.col("last_words")).otherwise(block_words).alias("limit"))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Draw the mix of ``docs`` (``doc_id, source, text``).

    Returns the documents, as ``doc_id, source, size, source_size, target, source_id,
    word_start`` (the place of the first word in the source), and the mix: a row for
    each stretch of a document in a block of an output shard, as ``shard, turn,
    epoch, source_id, word_start, doc_id, first_word, n_words``.

    A null source is a source, the last one. Null and empty texts have no words and
    are never taken. Rows that repeat an id have places of their own, and the documents
    keep the key ``_row`` if ``docs`` has one. The result
    depends on the rows alone, not on their order or partitions.
    """
    key = [c for c in docs.columns if c == "_row"]
    sized = written(docs.select(F.col("doc_id").cast("long"), "source",
                                word_count(F.col("text")).alias("size"), *key), "mixing")
    sources, shards = _sources(sized, block_words, seed)
    known = sources.select("source_id", F.col("source").alias("_source"), "source_size", "target")
    placed = running_total(
        sized.join(F.broadcast(known), sized["source"].eqNullSafe(known["_source"])).drop("_source")
        .withColumn("_order", F.struct("doc_id", "size")),
        "source_id", "_order", F.col("size"), "word_start").drop("_order")
    placed = written(placed, "mixing")
    end = F.col("word_start") + F.col("size")
    width = F.lit(block_words)
    blocks = placed.where("size > 0").select(
        "source_id", "doc_id", "word_start", "size", F.explode(F.sequence(
            F.floor(F.col("word_start") / width), F.floor((end - 1) / width))).alias("block"))
    start = F.greatest("word_start", F.col("block") * width)
    drawn = blocks.join(_slots(shards, sources, block_words, seed), ["source_id", "block"]).select(
        "shard", "turn", "epoch", "source_id", "word_start", "doc_id",
        (start - F.col("word_start")).alias("first_word"),
        (F.least(end, F.col("block") * width + F.col("limit")) - start).alias("n_words"))
    return placed, drawn.where("n_words > 0")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Every document with the words the mix takes of it, repeats counted.

    Returns ``doc_id, size, source_size, target, taken``.
    """
    placed, drawn = mix(docs)
    taken = drawn.groupBy("source_id", "word_start").agg(F.sum("n_words").alias("taken"))
    # Documents without words share their place with another; they have nothing to take.
    return placed.withColumn("_words", F.col("size") > 0).join(
        taken.withColumn("_words", F.lit(True)), ["source_id", "word_start", "_words"], "left"
    ).select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    Stretches that follow one another in a document are put together, so a document
    taken whole comes back whole, once for each time it is taken. Ids may be null or
    stand on several texts, and further columns may have any names.
    """
    rows = keyed(docs, "mixing")
    placed, drawn = mix(rows.select("_row", "_doc.doc_id", "_doc.source", "_doc.text"))
    spans = drawn.groupBy("source_id", "word_start").agg(F.sort_array(F.collect_list(
        F.struct("epoch", "first_word", "n_words"))).alias("_spans")).join(
        placed.where("size > 0").select("source_id", "word_start", "_row", "size"), ["source_id", "word_start"])
    taken = spans.select("_row", F.col("size").alias("_size"), joined_spans("_spans").alias("_parts"))
    parts = rows.join(taken, "_row").withColumn("_text", F.explode(stretches(F.col("_doc.text"), "_parts", "_size")))
    columns = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return parts.select(*[columns.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns])


def joined_spans(spans: str) -> Column:
    """Sorted ``epoch, first_word, n_words`` as ``first_word, n_words``, neighbours put together."""
    def apart(left: Column, right: Column) -> Column:
        return ~((left["epoch"] == right["epoch"]) & (left["first_word"] + left["n_words"] == right["first_word"]))

    firsts = F.filter(spans, lambda s, k: (k == 0) | apart(F.get(spans, k - 1), s))
    lasts = F.filter(spans, lambda s, k: (k == F.size(spans) - 1) | apart(s, F.get(spans, k + 1)))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(
        a["first_word"].alias("first_word"),
        (b["first_word"] + b["n_words"] - a["first_word"]).alias("n_words")))


def stretches(text: Column, parts: str, size: str) -> Column:
    """The parts of a text of ``size`` words that ``parts`` name, with the white space inside.

    Only texts that are taken in part are cut into words.
    """
    cut = F.exists(parts, lambda p: p["n_words"] < F.col(size))
    words = F.when(cut, F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), 0))
    # Inside the outer array the words are computed once, not for every part.
    held = F.array(F.struct(words.alias("words"), text.alias("text"), F.col(parts).alias("parts"), F.col(size).alias("size")))
    return F.flatten(F.transform(held, lambda d: F.transform(d["parts"], lambda p: F.when(
        p["n_words"] == d["size"], d["text"]).otherwise(F.regexp_replace(F.array_join(F.slice(
            d["words"], (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), ""), r"^[\x20\x09-\x0D]+", "")))))


def mix_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents of ``source_dir`` and report what is taken of each."""
    return mixed_sizes(spark.read.parquet(f"{source_dir}/documents.parquet"))
