"""Passages that several documents share, by MinHash banding of paragraphs.

A text's own paragraphs, split at line breaks, are compared whole. Shared passages are
often pasted into the middle of other text, too, where line breaks say nothing about
them. Stretches of fixed length find these. They start where the text itself decides,
at the smallest shingle hash around, so copies of a passage have the same stretches,
whatever surrounds them. Their matches are then extended until the texts differ.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notecoder.llm.graph import bucket_links, components
from notecoder.llm.tables import release_shuffles, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
STRETCH_WORDS = 24
# Of so many places in a row one at least starts a stretch. A passage is found for sure
# from STRETCH_WORDS + START_REACH - 1 words on, which is 51.
START_REACH = 28
RECALL = 0.95
# Shared words in a row that make a passage; fewer, such as a lone repeated line, are ordinary text.
PASSAGE_WORDS = 24
# A bucket with so many rows among a few documents is common, and its rows are dealt to many tasks.
COMMON_ROWS = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Words from a to b of one text that stand from c to d in another.
_PART = "struct<a: int, b: int, c: int, d: int>"


def bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = 2) -> int:
    """Bands of ``rows`` hashes that find pairs of this similarity with this recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def _words(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The paragraphs and stretches of a text, and a hash for every run of five words.

    Returns the shingles, and for each paragraph its first word, its words and its first
    shingle. One of fewer than five words is a shingle of its own, after the others.
    """
    lines = [line.split() for line in text.encode("utf-8", "replace").lower().splitlines()]
    sizes = np.array([len(line) for line in lines if line], dtype=np.int64)
    count = int(sizes.sum())
    hashes = np.zeros(count + SHINGLE_WORDS, dtype=np.uint64)
    hashes[:count] = np.fromiter(map(zlib.crc32, chain.from_iterable(lines)), np.uint64, count)
    n = max(count - SHINGLE_WORDS + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        total = total * _ODD + hashes[k:k + n]
    total = _mixed(total)
    starts = np.cumsum(sizes) - sizes
    short = sizes < SHINGLE_WORDS
    own = sizes[short].astype(np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        own = np.where(k < sizes[short], own * _ODD + hashes[starts[short] + k], own)
    at = starts.copy()
    at[short] = n + np.arange(short.sum())
    places = count - STRETCH_WORDS + 1
    if places > 0:
        around = np.lib.stride_tricks.sliding_window_view(total[:places], min(START_REACH, places))
        cuts = np.unique(around.argmin(1) + np.arange(len(around)))
        starts, at = np.concatenate([starts, cuts]), np.concatenate([at, cuts])
        sizes = np.concatenate([sizes, np.full(len(cuts), STRETCH_WORDS)])
    return np.concatenate([total, _mixed(own)]), starts, sizes, at


def _n_shingles(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(sizes - SHINGLE_WORDS + 1, 1)


def _reduced(how: np.ufunc, values: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``how`` over ``n`` values from each place ``at``."""
    if not len(at):
        return values[:0]
    return how.reduceat(np.append(values, values[:1]), np.stack([at, at + n], 1).ravel())[::2]


def _content(hashes: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One number for the shingles of each paragraph, in order."""
    powers = np.multiply.accumulate(np.full(len(hashes), _ODD))
    back = np.multiply.accumulate(np.full(len(hashes), _INVERSE))
    return _mixed(_reduced(np.add, hashes * powers, at, n) * back[at]).view(np.int64)


def dealt(keys: np.ndarray, ids: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows need not meet the others of their bucket, and the ``common`` buckets so far.

    Two documents of each common bucket still go there, so that rows of other tasks find
    out that it is shared. The rest are known to be.
    """
    if not len(keys):
        return np.zeros(0, dtype=bool), common
    order = np.lexsort((ids, keys))
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[0]]))
    last = np.append(first[1:], len(order)) - 1
    many = (last - first >= COMMON_ROWS - 1) & (ids[order[first]] != ids[order[last]])
    rest = np.repeat(many, last - first + 1)
    rest[first] = rest[last] = False
    out = np.zeros(len(keys), dtype=bool)
    out[order[rest]] = True
    if len(common):
        out |= common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys
    return out, np.union1d(common, keys[order[first[many]]])


def _sketches(docs: DataFrame) -> DataFrame:
    """A row for each band of each paragraph of a document.

    ``part`` is 0 where the row must meet its bucket, and any other number where the bucket
    is known to be shared.
    """
    n_bands = bands()
    seeds = _mixed(np.arange(1, 2 * n_bands + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first:first + 200]
                found = [paragraphs(text) for text in part["text"]]
                ids = np.repeat(part["doc_id"].to_numpy(), [len(f[1]) for f in found])
                hashes, starts, sizes, at = (np.concatenate([f[k] for f in found]) for k in range(4))
                ahead = np.cumsum([0, *(len(f[0]) for f in found)])[:-1]
                at, n = at + np.repeat(ahead, [len(f[1]) for f in found]), _n_shingles(sizes)
                lowest = [_reduced(np.minimum, _mixed(hashes ^ seed), at, n) for seed in seeds]
                keys = [_mixed(_mixed(a * _ODD + b) + np.uint64(k)).view(np.int64)
                        for k, (a, b) in enumerate(zip(lowest[::2], lowest[1::2]))]
                buckets, owners = np.concatenate(keys), np.tile(ids, n_bands)
                known, common = dealt(buckets, owners, common)
                parts = np.where(known, 1 + _mixed(owners.astype(np.uint64)) % np.uint64(4096), 0)
                yield pd.DataFrame({"bucket": buckets, "part": parts.astype(np.int32)} | {
                    name: np.tile(values, n_bands) for name, values in (
                        ("item", _content(hashes, at, n)), ("doc_id", ids), ("start", starts), ("n", sizes))})

    return docs.mapInPandas(sketch, "bucket long, part int, item long, doc_id long, start int, n int")


def _similar(value: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which sets of shingles have the Jaccard similarity asked for."""
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    own, others = np.sort(value), np.concatenate(values)
    found = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
    shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
    return shared >= SIMILARITY * (len(value) + sizes - shared)


def _paragraph_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles, in order, of ``wanted`` paragraphs (``item, doc_id, start, n``), read from the texts."""
    starts = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("item", "start", "n")).alias("wanted"))

    @F.pandas_udf("array<struct<item: long, value: array<long>>>")
    def read(text: pd.Series, wanted: pd.Series) -> pd.Series:
        out = []
        for t, items in zip(text, wanted):
            hashes, starts, sizes, at = paragraphs(t)
            place = {(int(s), int(n)): int(k) for s, n, k in zip(starts, sizes, at)}
            rows = [(p["item"], place[p["start"], p["n"]], p["n"]) for p in items if (p["start"], p["n"]) in place]
            out.append([(item, hashes[k:k + max(n - SHINGLE_WORDS + 1, 1)].view(np.int64)) for item, k, n in rows])
        return pd.Series(out)

    return docs.join(starts, "doc_id").select(F.explode(read("text", "wanted")).alias("p")).select("p.*")


def common_parts(value: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Where a paragraph repeats a similar one: first word and end here, and there.

    Changed words inside belong to the part, unless they are as many as a stretch has:
    those are text of their own. Words at the ends that the other lacks stay out.
    """
    order = np.argsort(other, kind="stable")
    near = order[np.minimum(np.searchsorted(other, value, sorter=order), len(other) - 1)]
    at = np.flatnonzero(other[near] == value)
    if not len(at):
        return []
    cuts = np.flatnonzero(np.diff(at) >= STRETCH_WORDS + SHINGLE_WORDS) + 1
    return [(int(p[0]), int(p[-1]) + SHINGLE_WORDS, int(near[p[0]]), int(near[p[-1]]) + SHINGLE_WORDS)
            for p in np.split(at, cuts)]


def extended(words: list[bytes], others: list[bytes], parts: list) -> list[tuple[int, int, int, int]]:
    """Common parts of two texts, made longer at both ends until the texts differ."""
    out, reached = [], {}
    for a, b, c, d in sorted(parts):
        if a - c == b - d and b <= reached.get(a - c, 0):
            continue
        while a and c and words[a - 1] == others[c - 1]:
            a, c = a - 1, c - 1
        while b < len(words) and d < len(others) and words[b] == others[d]:
            b, d = b + 1, d + 1
        reached[b - d] = b
        out.append((a, b, c, d))
    return out


def _extended(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """``matches`` (``doc_id, first_id, part``) extended word by word in the texts."""
    pairs = written(matches.groupBy("doc_id", "first_id").agg(F.collect_list("part").alias("parts")), "passages")
    ids = written(pairs.select("doc_id").union(pairs.select("first_id")).distinct(), "passages")
    texts = written(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "passages")
    release_shuffles(docs.sparkSession)

    @F.pandas_udf(f"array<{_PART}>")
    def extend(text: pd.Series, first: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([extended(_words(t), _words(f), [(p["a"], p["b"], p["c"], p["d"]) for p in ps])
                          for t, f, ps in zip(text, first, parts)])

    firsts = texts.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first"))
    return pairs.join(texts, "doc_id").join(firsts, "first_id").select(
        "doc_id", "first_id", F.explode(extend("text", "first", "parts")).alias("part"))


def _passages(doc_id: int, spans: list) -> list[tuple[int, int, bool, int]]:
    """The passages of one document, cut wherever ``removed`` or the first document changes.

    Shared words count only where ``PASSAGE_WORDS`` of them follow one another.
    """
    none = np.iinfo(np.int64).max
    end = max(s["b"] for s in spans)
    first, held = np.full(end + 2, none), np.zeros(end + 2, dtype=bool)
    for s in spans:
        if not s["removed"]:
            held[s["a"] + 1:s["b"] + 1] = True
        else:
            np.minimum(first[s["a"] + 1:s["b"] + 1], s["first_id"], out=first[s["a"] + 1:s["b"] + 1])
    removed = first != none
    first[held & ~removed] = doc_id
    shared = held | removed
    edges = np.flatnonzero(np.diff(shared))
    for a, b in zip(edges[::2], edges[1::2]):
        if b - a < PASSAGE_WORDS:
            shared[a + 1:b + 1] = removed[a + 1:b + 1] = False
    cuts = np.flatnonzero((np.diff(first) != 0) | (np.diff(removed) != 0) | (np.diff(shared) != 0))
    return [(int(a), int(b - a), bool(removed[a + 1]), int(first[a + 1]))
            for a, b in zip(cuts[:-1], cuts[1:]) if shared[a + 1]]


def shared_passages(docs: DataFrame) -> DataFrame:
    """Find the passages that documents share with others, exactly or nearly.

    Paragraphs between line breaks, of any length, and stretches of 24 words anywhere are
    linked when they are equal, or when the exact Jaccard similarity of their five-word
    shingles is 0.8 or more. In each connected group the first one, by document and
    place, stays. Every passage of at least 51 words that two documents have in common
    holds such a stretch, and shorter ones from 24 words on by chance. Matches of
    stretches go on against the first occurrence until the texts differ.

    Fewer than 24 shared words in a row, such as a line that many texts have, are no
    passage and are left alone; several such lines together can be one.

    Returns a row a passage: ``doc_id, first_word, n_words, removed`` (false where this
    is the first occurrence) and ``first_doc_id``, the smallest document it is shared
    with. A new passage starts where either changes, so one copy of all shared text
    stays. Documents that share nothing are absent, and so are null texts. Rows that
    repeat an id count as one document; rows without an id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    bucket = Window.partitionBy("bucket", "part")
    found = written(_sketches(texts).withColumns({
        "low": F.min("doc_id").over(bucket), "high": F.max("doc_id").over(bucket)})
        .where("part > 0 or low < high").drop("part", "low", "high"), "passages")
    release_shuffles(docs.sparkSession)
    # One row a paragraph and bucket, however many documents have it, before buckets meet.
    items = found.groupBy("bucket", "item").agg(F.min(F.struct("doc_id", "start", "n")).alias("at"))
    several = items.groupBy("bucket").count().where("count > 1")
    candidates = written(items.join(several.select("bucket"), "bucket", "left_semi"), "passages")
    wanted = candidates.groupBy("item").agg(F.min("at").alias("at")).select("item", "at.*")
    shingles = written(_paragraph_shingles(texts, wanted).dropDuplicates(["item"]), "passages")
    release_shuffles(docs.sparkSession)
    links = bucket_links(candidates.select("bucket", "item").join(
        shingles.select("item", F.array_distinct("value").alias("value")), "item"), _similar)

    places = found.select("item", "doc_id", "start", "n").distinct()
    items = places.groupBy("item").agg(F.min(F.struct("doc_id", "start")).alias("at"), F.max("doc_id").alias("last_id"))
    linked = components(links)
    release_shuffles(docs.sparkSession)
    items = written(items.join(linked, "item", "left").withColumn(
        "group", F.coalesce("component", "item")).drop("component"), "passages")
    groups = items.groupBy("group").agg(F.min(F.struct("at", "item")).alias("first"), F.max("last_id").alias("group_last"))
    items = items.join(groups.where("first.at.doc_id < group_last"), "group")

    @F.pandas_udf(f"array<{_PART}>")
    def common(value: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([common_parts(v, o) for v, o in zip(value, other)])

    near = items.where("item <> first.item").select("item", F.col("first.item").alias("other")).join(
        shingles, "item").join(shingles.select(F.col("item").alias("other"), F.col("value").alias("_other")), "other")
    near = near.select("item", common("value", "_other").alias("parts"))
    known = written(items.join(near, "item", "left").select(
        "item", "at", "first", "parts"), "passages")
    placed = places.join(known, "item").withColumn("here", F.struct("doc_id", "start"))

    def part(a: str, b: str, c: str, d: str) -> Column:
        return F.expr(f"struct(int({a}) as a, int({b}) as b, int({c}) as c, int({d}) as d)")

    exact = placed.where("here <> at").select(
        "doc_id", F.col("at.doc_id").alias("first_id"), "n", part("start", "start + n", "at.start", "at.start + n").alias("part"))
    similar = placed.where("doc_id <> first.at.doc_id or start >= first.at.start + n").select(
        "doc_id", F.col("first.at.doc_id").alias("first_id"), "n", "start", F.col("first.at.start").alias("there"),
        F.explode("parts").alias("p")).select("doc_id", "first_id", "n", part(
            "start + p.a", "start + p.b", "there + p.c", "there + p.d").alias("part"))
    matches = written(exact.unionByName(similar), "passages")
    release_shuffles(docs.sparkSession)
    longer = written(_extended(texts, matches.where(F.col("n") == STRETCH_WORDS)), "passages")
    release_shuffles(docs.sparkSession)
    parts = matches.where(F.col("n") != STRETCH_WORDS).drop("n").unionByName(longer)
    kept = parts.select(F.col("first_id").alias("doc_id"), F.col("part.c").alias("a"), F.col("part.d").alias("b")).distinct()
    spans = parts.select("doc_id", "part.a", "part.b", F.lit(True).alias("removed"), "first_id").union(
        kept.select("doc_id", "a", "b", F.lit(False), "doc_id"))

    @F.pandas_udf("array<struct<first_word: int, n_words: int, removed: boolean, first_doc_id: long>>")
    def passages(doc_id: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_passages(i, s) for i, s in zip(doc_id, spans)])

    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("a", "b", "removed", "first_id")).alias("spans")).select(
        "doc_id", F.explode(passages("doc_id", "spans")).alias("p")).select("doc_id", "p.*")


def shared_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages shared among all documents of ``source_dir``."""
    return shared_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
