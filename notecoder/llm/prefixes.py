"""The tree of turns that conversations have in common from their start.

Conversations are rebuilt from the head of another one and a rest of their own. No
rebuilt text is ever made: a run of turns is a value and a length, and two runs join by

    (a, m) * (b, n) = (a + r**m * b, m + n)        modulo 2**64,

so a rebuilt beginning is the product of a head and a part of the own turns. Equal products
make a node of the tree, once their last turns and their parents are known to be equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.llm.tables import join_facts, word_count, written

# A conversation may begin with up to so many turns of the first one of its family.
LONGEST_HEAD = 3
FAMILY = 20
LISTED_IDS = 10_000
_SEEDS = 8
_NODE = ["depth", "value"]


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each exponent, modulo 2**64."""
    out, square, left = np.ones(len(exponents), np.uint64), np.uint64(base), exponents.astype(np.uint64)
    with np.errstate(over="ignore"):
        while left.any():
            out = np.where(left & np.uint64(1), out * square, out)
            square, left = square * square, left >> np.uint64(1)
    return out


def _unsigned(values: pd.Series) -> np.ndarray:
    return values.to_numpy(np.int64).view(np.uint64)


class Products:
    """Runs of turns as products for one multiplier, an odd number."""

    def __init__(self, seed: int):
        self.r = (0x9E3779B97F4A7C15 + (seed << 8)) | 1
        self.inverse = pow(self.r, -1, 1 << 64)

    def between(self, ahead: np.ndarray, total: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The run from ``place`` on, given the totals of all turns before and up to its end."""
        return (total - ahead) * _power(self.inverse, place)

    def joined(self, head: np.ndarray, length: np.ndarray, rest: np.ndarray) -> np.ndarray:
        return head + _power(self.r, length) * rest


def _ordered_turns(conversations: DataFrame, seed: int) -> DataFrame:
    """All turns, ordered by conversation and turn, each with a key for its role and text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"),
        F.xxhash64(F.lit(seed), role, text).alias("key"))


def _keys_are_unique(turns: DataFrame) -> bool:
    """Whether no two different turns have the same key."""
    different = turns.select("key", "role", "text").distinct()
    return different.groupBy("key").count().where("count > 1").isEmpty()


def _totals(turns: DataFrame, products: Products) -> DataFrame:
    """Each turn's place among all turns, and the totals before and after it.

    Tasks sum up a range of sorted turns each; what lies before a range is added afterwards,
    from one row for each task.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, place, total, words = TaskContext.get().partitionId(), 0, np.uint64(0), 0
        with np.errstate(over="ignore"):
            for batch in batches:
                if not len(batch):
                    continue
                places = place + np.arange(len(batch))
                terms = _unsigned(batch["key"]) * _power(products.r, places)
                totals, n_words = total + np.cumsum(terms), batch["n_words"].to_numpy()
                until = words + np.cumsum(n_words)
                yield pd.DataFrame({
                    "part": part, "place": places, "conv_id": batch["conv_id"], "key": batch["key"], "n_words": n_words,
                    "ahead": (totals - terms).view(np.int64), "total": totals.view(np.int64), "words_ahead": until - n_words})
                place, total, words = place + len(batch), totals[-1], int(until[-1])

    # The row number lets splitters cut through repeated rows, too.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "lead", "key", "row"]
    local = written(
        turns.select("conv_id", "turn", "role", F.left("text", F.lit(64)).alias("lead"), "key",
                     word_count(F.col("text")).alias("n_words"), F.monotonically_increasing_id().alias("row"))
        .repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "key", "n_words").mapInPandas(
            scan, "part int, place long, conv_id long, key long, n_words long, ahead long, total long, words_ahead long"),
        "prefixes")
    ends = local.groupBy("part").agg(F.max_by(F.struct("place", "total", "words_ahead", "n_words"), "place").alias("end"))
    before, shifts = (0, 0, 0), {}
    for row in sorted(ends.collect(), key=lambda r: r["part"]):
        place, total, words = shifts[row["part"]] = before
        end = row["end"]
        before = (place + end["place"] + 1, (total + pow(products.r, place, 1 << 64) * end["total"]) % (1 << 64),
                  words + end["words_ahead"] + end["n_words"])

    def shift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            moved = np.array([shifts[p] for p in batch.pop("part")], dtype=object).reshape(-1, 3)
            places, totals, words = moved[:, 0].astype(np.int64), moved[:, 1].astype(np.uint64), moved[:, 2].astype(np.int64)
            for name in ("ahead", "total"):
                batch[name] = products.joined(totals, places, _unsigned(batch[name])).view(np.int64)
            yield batch.assign(place=batch["place"] + places, words_ahead=batch["words_ahead"] + words)

    return written(local.mapInPandas(
        shift, "place long, conv_id long, key long, n_words long, ahead long, total long, words_ahead long"), "prefixes")


def rebuild_plan(conversations: DataFrame) -> DataFrame:
    """``conv_id, base_id, head``: how many turns of which conversation replace the first own ones."""
    conv_id = F.col("conv_id")
    return conversations.withColumns({
        "base_id": conv_id - conv_id % FAMILY, "head": (F.crc32(conv_id.cast("string")) % (LONGEST_HEAD + 1)).cast("int")})


def _paths(totals: DataFrame, products: Products) -> tuple[DataFrame, DataFrame]:
    """The rebuilt conversations, and a row for each of their beginnings."""

    @F.pandas_udf("long")
    def run(ahead: pd.Series, total: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(products.between(_unsigned(ahead), _unsigned(total), place.to_numpy()).view(np.int64))

    @F.pandas_udf("long")
    def joined(head: pd.Series, length: pd.Series, ahead: pd.Series, total: pd.Series, place: pd.Series) -> pd.Series:
        rest = products.between(_unsigned(ahead), _unsigned(total), place.to_numpy())
        return pd.Series(products.joined(_unsigned(head), length.to_numpy(), rest).view(np.int64))

    sizes = written(totals.groupBy("conv_id").agg(F.min("place").alias("start"), F.count("*").alias("n_turns")), "prefixes")
    placed = written(join_facts(totals, sizes, ["conv_id"], "n_turns"), "prefixes")
    # At most three turns of each conversation meet here.
    first = F.sort_array(F.collect_list(F.struct("place", "key", "n_words", "ahead", "total", "words_ahead")))
    firsts = written(placed.where(F.col("place") < F.col("start") + LONGEST_HEAD).groupBy("conv_id", "start", "n_turns")
                     .agg(first.alias("first")), "prefixes")
    bases = firsts.select(F.col("conv_id").alias("base_id"), F.col("first").alias("base"))
    convs = rebuild_plan(firsts).join(bases, "base_id", "left").withColumn(
        "taken", F.least("head", F.coalesce(F.size("base"), F.lit(0))))
    last = F.get("base", F.col("taken") - 1)
    origin = F.get("base", F.lit(0))
    cut = F.get("first", F.col("head") - 1)
    zero = F.lit(0).cast("long")
    convs = written(convs.select(
        "conv_id", "n_turns", "head", "taken", F.slice("base", 1, F.col("taken")).alias("base"),
        F.when(F.col("taken") > 0, run(F.coalesce(origin["ahead"], zero), F.coalesce(last["total"], zero),
                                       F.coalesce(origin["place"], zero))).otherwise(zero).alias("head_value"),
        F.when(F.col("taken") > 0, last["words_ahead"] + last["n_words"] - origin["words_ahead"]).otherwise(zero).alias("head_words"),
        # Where the own turns go on: their totals, words and place.
        (F.col("start") + F.col("head")).alias("cut"),
        F.when(F.col("head") == 0, F.get("first", F.lit(0))["ahead"]).otherwise(cut["total"]).alias("cut_ahead"),
        F.when(F.col("head") == 0, F.get("first", F.lit(0))["words_ahead"]).otherwise(
            cut["words_ahead"] + cut["n_words"]).alias("cut_words")), "prefixes")

    step = F.col("t")
    start = F.get("base", F.lit(0))
    heads = convs.select("*", F.posexplode("base").alias("at", "t")).select(
        "conv_id", (F.col("at") + 1).cast("long").alias("depth"),
        run(start["ahead"], step["total"], start["place"]).alias("value"),
        run(start["ahead"], step["ahead"], start["place"]).alias("parent"),
        step["key"].alias("key"), step["n_words"].alias("n_words"),
        (step["words_ahead"] - start["words_ahead"]).alias("words_before"),
        ((F.col("at") + 1 == F.col("taken")) & (F.col("n_turns") <= F.col("head"))).alias("last"))
    facts = convs.where("n_turns > head").select(
        "conv_id", "n_turns", "taken", "head_value", "head_words", "cut", "cut_ahead", "cut_words")
    rest = join_facts(placed.drop("n_turns"), facts, ["conv_id"], "n_turns").where("place >= cut")
    length = F.col("taken").cast("long")
    own = rest.select(
        "conv_id", (length + F.col("place") - F.col("cut") + 1).alias("depth"),
        joined("head_value", length, "cut_ahead", "total", "cut").alias("value"),
        joined("head_value", length, "cut_ahead", "ahead", "cut").alias("parent"),
        "key", "n_words", (F.col("head_words") + F.col("words_ahead") - F.col("cut_words")).alias("words_before"),
        (F.col("place") == F.col("start") + F.col("n_turns") - 1).alias("last"))
    return convs, written(heads.unionByName(own), "prefixes")


def _nodes(paths: DataFrame) -> DataFrame | None:
    """The nodes below the root, or none if different beginnings have the same value."""
    nodes = written(paths.groupBy(*_NODE).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"),
        F.max("parent").alias("_parent"), F.min("key").alias("_key"), F.max("key").alias("_last_key")), "prefixes")
    if not nodes.where("parent <> _parent or _key <> _last_key").isEmpty():
        return None
    return nodes.drop("_parent", "_key", "_last_key")


def _id_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's ascending, comma-joined ids.

    Sorted ids are first joined in lists of bounded length; a node's lists then stream past.
    """
    order = [*_NODE, "conv_id"]
    place = F.monotonically_increasing_id()
    ids = F.sort_array(F.collect_list("conv_id"))
    lists = ends.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_list", F.floor(place / LISTED_IDS)).groupBy(
        *_NODE, "_list").agg(F.min("conv_id").alias("first"), F.array_join(ids.cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for depth, value, ids in batch.itertuples(index=False):
                if (depth, value) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (depth, value), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*_NODE, "ends_sha256"])

    return lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").select(*_NODE, "ids").mapInPandas(
        digest, "depth long, value long, ends_sha256 string")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """All beginnings that rebuilt conversations (``conv_id, turn, role, text``) have.

    A conversation starts with the first turns of its family's first one, as many as
    :func:`rebuild_plan` says or there are, and goes on with its own turns after as many.
    Turns follow one another by ``turn``, null first, then by role and text. Null roles and
    texts count as empty; rows without a conversation are left out; repeated rows are turns
    of their own. An empty table gives an empty tree.

    Returns a row for each node, also for the root, which has no turn: ``conv_id``, the
    smallest conversation that begins so; ``depth``; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves`` and ``saved_tokens``, both over the nodes from here on, where
    a node saves its last turn's words for every conversation but one; and ``ends_sha256``
    of the ids of the conversations that end here.
    """
    for seed in range(_SEEDS):
        products, turns = Products(seed), _ordered_turns(conversations, seed)
        if not _keys_are_unique(turns):
            continue
        convs, paths = _paths(_totals(turns, products), products)
        nodes = _nodes(paths)
        if nodes is not None:
            return _tree(convs, paths, nodes)
    raise RuntimeError(f"different turns had equal keys with each of {_SEEDS} seeds")


def _tree(convs: DataFrame, paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sums over subtrees without walking them.

    A node belongs to its smallest conversation. Each leaf is thus some conversation's own,
    and what a conversation saves lies before the first node that it owns.
    """
    zero = F.lit(0).cast("long")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("value")).agg(
        F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", zero)), "prefixes")
    owned = written(join_facts(paths.drop("parent", "key"), nodes.select(*_NODE, "owner", "n_convs", "n_children"), _NODE, "n_convs")
                    .withColumn("own", F.col("owner") == F.col("conv_id")), "prefixes")
    leaf = F.col("last") & F.col("own") & (F.col("n_children") == 0)
    facts = written(owned.groupBy("conv_id").agg(
        F.count("*").alias("length"), F.max(leaf.cast("long")).alias("leaf"),
        F.sum(F.when(F.col("own"), zero).otherwise(F.col("n_words"))).alias("shared")), "prefixes")
    sums = join_facts(owned, facts, ["conv_id"], "length").groupBy(*_NODE).agg(
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.when(F.col("own"), zero).otherwise(F.col("shared") - F.col("words_before"))).alias("saved_tokens"))

    whole = convs.agg(F.min("conv_id").alias("owner"), F.count("*").alias("n")).first()
    below = facts.agg(F.coalesce(F.sum("leaf"), zero).alias("leaves"), F.coalesce(F.sum("shared"), zero).alias("saved")).first()
    root = convs.sparkSession.createDataFrame(
        [(0, 0, whole["owner"], whole["n"], None, nodes.where("depth = 1").count(), max(below["leaves"], 1), below["saved"])]
        if whole["n"] else [], "depth long, value long, owner long, n_convs long, parent long, n_children long, "
                               "n_leaves long, saved_tokens long")
    tree = written(root.unionByName(nodes.join(sums, _NODE)), "prefixes")
    parents = tree.where("n_children > 0").select(
        F.col("depth").alias("_depth"), F.col("value").alias("parent"), F.col("owner").alias("parent_conv_id"), "n_children")
    below = join_facts(tree.where("depth > 0").withColumn("_depth", F.col("depth") - 1).withColumnRenamed("n_children", "_children"),
                       parents, ["_depth", "parent"], "n_children").drop("n_children").withColumnRenamed("_children", "n_children")
    ends = paths.where("last").select(*_NODE, "conv_id").unionByName(
        convs.where("taken = 0 and n_turns <= head").select(zero.alias("depth"), zero.alias("value"), "conv_id"))
    columns: list[Column] = [F.col("owner").alias("conv_id"), F.col("depth"), F.col("parent_conv_id"), F.col("n_convs"),
                             F.col("n_children"), F.col("n_leaves"), F.col("saved_tokens")]
    return below.unionByName(tree.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")), allowMissingColumns=True).join(
        _id_digests(ends), _NODE, "left").select(
        *columns, F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def prefix_tree_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tree of all conversations of ``source_dir``."""
    return prefix_tree(spark.read.parquet(f"{source_dir}/conversations.parquet"))
