"""Documents packed into as few fixed-length training sequences as possible.

The plan depends only on how many pieces there are of each length, at most one
number a token of the sequence length, so it fits the driver for any corpus. Long
lengths are rounded up within groups of equal cardinality, a linear program finds
how often to use each combination of those few sizes, the real lengths take the
places of the rounded ones, and short pieces go where they fit best.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.llm.tables import running_total, written
from notecoder.llm.tokens import CACHE_PIECES, encoder, read_definition, tokenizer_path

CAPACITY = 2048
GROUPS = 64
# Pieces of at most capacity / share are short: they fill what others leave. Each
# share is tried, and the plan with the fewest sequences is used.
SHORT_SHARES = (2, 3, 4)

_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")


# -- the plan, on counts of lengths ------------------------------------------------


def _groups(counts: dict[int, int], n_groups: int) -> list[list[list[int]]]:
    """Lengths from the longest down, in groups of about equally many pieces.

    Each group is a list of ``[length, count]`` runs; a length can lie in several.
    """
    total = sum(counts.values())
    size = -(-total // n_groups)
    groups, room = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                groups.append([])
                room = size
            take = min(left, room)
            groups[-1].append([length, take])
            left, room = left - take, room - take
    return groups


def _best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` within ``capacity`` (a knapsack)."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        gain = best[room - sizes[fits]] + values[fits]
        k = int(gain.argmax())
        best[room], last[room] = gain[k], fits[k]
        if best[room - 1] >= best[room]:
            best[room], last[room] = best[room - 1], -2
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0 and last[room] != -1:
        if last[room] == -2:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return float(best[capacity]), pattern


def _configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use each combination of rounded sizes, by column generation.

    The linear program's solution is rounded down; what remains is left to the
    caller's best fit.
    """
    size, need = np.array(sizes), np.array(demand, dtype=float)
    basis = np.diag([float(capacity // s) for s in sizes])
    used = need / np.diag(basis)
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(size, np.maximum(prices, 0), capacity)
        if value <= 1 + 1e-7:
            break
        step = np.linalg.solve(basis, pattern.astype(float))
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        basis[:, out] = pattern
    return [(basis[:, k].round().astype(np.int64), int(used[k] + 1e-6)) for k in range(len(sizes))]


def plan(counts: dict[int, int], capacity: int = CAPACITY, n_groups: int = GROUPS
         ) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences for ``counts`` pieces of each length: ``(how many, lengths in each)``.

    Lengths are from 1 to ``capacity``. Work and result depend on the number of
    different lengths, not on the number of pieces.
    """
    plans = (_plan(counts, capacity, n_groups, capacity // share) for share in SHORT_SHARES)
    return min(plans, key=lambda groups: sum(times for times, _ in groups))


def _plan(counts: dict[int, int], capacity: int, n_groups: int, longest_short: int
          ) -> list[tuple[int, tuple[int, ...]]]:
    """The plan that counts pieces of up to ``longest_short`` as short."""
    counts = {k: n for k, n in counts.items() if n}
    short = {k: n for k, n in counts.items() if k <= longest_short and k != capacity}
    full = counts.get(capacity, 0)
    long = {k: n for k, n in counts.items() if k not in short and k != capacity}
    packed = [(full, (capacity,))] if full else []
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by room left
    if long:
        groups = _groups(long, min(n_groups, len(long)))
        sizes = [g[0][0] for g in groups]
        patterns = _configurations(sizes, [sum(n for _, n in g) for g in groups], capacity)
        for pattern, times in patterns:
            slots = [k for k, n in enumerate(pattern) for _ in range(n)]
            while times > 0 and all(groups[k] for k in slots):
                # As many alike sequences as the shortest run of equal lengths allows.
                runs = {k: groups[k][0] for k in slots}
                alike = min([times, *(run[1] // slots.count(k) for k, run in runs.items())])
                if alike:
                    lengths = tuple(runs[k][0] for k in slots)
                    for k in slots:
                        runs[k][1] -= alike
                else:  # a run ends within one sequence
                    alike, taken = 1, []
                    for k in slots:
                        if not groups[k]:
                            break
                        taken.append(groups[k][0][0])
                        groups[k][0][1] -= 1
                        if not groups[k][0][1]:
                            groups[k].pop(0)
                    lengths = tuple(taken)
                for k in runs:
                    while groups[k] and not groups[k][0][1]:
                        groups[k].pop(0)
                open_[capacity - sum(lengths)].append((alike, lengths))
                times -= alike
        rest: dict[int, int] = defaultdict(int)
        for group in groups:
            for length, n in group:
                rest[length] += n
        short = {**short, **rest}
    rooms = np.zeros(capacity + 1, dtype=bool)
    for room, held in open_.items():
        rooms[room] = bool(held)
    for length in sorted((k for k, n in short.items() if n), reverse=True):
        left = short[length]
        while left:
            fit = int(rooms[length:].argmax()) + length
            if not rooms[fit]:
                each = min(capacity // length, left)
                times = left // each
                new, lengths, left = capacity - each * length, (length,) * each, left - times * each
            else:
                n, old = open_[fit].pop()
                times = min(n, left)
                if n > times:
                    open_[fit].append((n - times, old))
                rooms[fit] = bool(open_[fit])
                new, lengths, left = fit - length, (*old, length), left - times
            open_[new].append((times, lengths))
            rooms[new] = True
    return packed + [group for held in open_.values() for group in held]


def _places(groups: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length, rows ``(first rank, first sequence, offset)`` in rank order."""
    places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for times, lengths in groups:
        offset = 0
        for length in lengths:
            places[length].append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


# -- the documents -----------------------------------------------------------------


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
           keep_ids: bool = False, cache_size: int = CACHE_PIECES) -> DataFrame:
    """Every document's ids, those of longer ones cut into pieces of ``capacity``.

    The first piece takes what is left over. With ``keep_ids`` the ids come along
    as little-endian 32-bit numbers in ``ids``.
    """
    definition = read_definition(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition, cache_size).encode
        for part in (b.iloc[k:k + 500] for b in batches for k in range(0, len(b), 500)):
            rows = []
            for doc_id, text in zip(part["doc_id"].astype("Int64"), part["text"]):
                ids = encode(text)
                ends = range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)
                start = 0
                for k, end in enumerate(ends):
                    cut_ids = ids[4 * start:4 * end]
                    rows.append((doc_id, k, start, end - start, zlib.crc32(cut_ids), cut_ids)[:5 + keep_ids])
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32",
                                              "ids"][:5 + keep_ids]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, _PIECES + ", ids binary" * keep_ids)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
         keep_ids: bool = False, cache_size: int = CACHE_PIECES) -> DataFrame:
    """Give every piece of every document a place in a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, with
    ``keep_ids``, ``ids``. Null and empty texts are documents of one end id. A row
    that repeats an id is packed again. Only ``doc_id`` and ``text`` are read; an
    empty table gives an empty one. A smaller ``cache_size`` saves memory and takes
    longer.
    """
    cut = written(pieces(docs, tokenizer, capacity, keep_ids, cache_size), "packing")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    places = cut.sparkSession.sparkContext.broadcast(_places(plan(counts, capacity)))
    order = F.struct("doc_id", "piece", "ids_crc32")
    ranked = running_total(cut.withColumn("_order", order), "length", "_order", F.lit(1), "rank")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for value in np.unique(lengths):
            at = np.flatnonzero(lengths == value)
            table = places.value[int(value)]
            row = table[np.searchsorted(table[:, 0], ranks[at], side="right") - 1]
            out[at, 0] = row[:, 1] + ranks[at] - row[:, 0]
            out[at, 1] = row[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    columns = [c for c in cut.columns if c != "ids"]
    return (ranked.withColumn("_place", place("length", "rank"))
            .select(*columns, "_place.sequence_id", "_place.offset", *["ids"] * keep_ids))


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id, n_tokens, doc_ids, ids``.

    ``packed`` comes from :func:`pack` with ``keep_ids``. A sequence's pieces are
    bounded by its length, so each group is small.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.aggregate("p.length", F.lit(0).cast("long"), lambda a, x: a + x).alias("n_tokens"),
        F.col("p.doc_id").alias("doc_ids"),
        F.aggregate("p.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"))


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of ``source_dir`` packed into sequences of 2,048 tokens."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_path())
