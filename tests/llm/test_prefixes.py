"""The tree of common beginnings against a plain version. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from notecoder.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_tree(rows: list[tuple]) -> set[tuple]:
    turns: dict[int, list] = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    texts = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members: dict[tuple, list] = {}
    for c in texts:
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt = texts.get(c - c % 20, [])[:h] + texts[c][h:]
        for d in range(len(rebuilt) + 1):
            members.setdefault(tuple(rebuilt[:d]), []).append((c, d == len(rebuilt)))
    out = set()
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in below if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c, last in sorted(held) if last)
        out.add((min(held)[0], len(node), min(members[node[:-1]])[0] if node else None, len(held),
                 sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    said = ["hi", "ok then", "tell me more", None, "", "a b c d"]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(said))
            for c in range(150) if c % 60 for t in range(rng.choice([1, 1, 2, 3, 5, 9]))]
    rows += [(200 + c, t, "user", "copy") for c in range(40) for t in range(6)]
    rows += [(300, t, "user", f"long {t % 7}") for t in range(500)] + [(301, t, "user", f"long {t % 7}") for t in range(480)]
    return rows + rows[:9] + [(4, None, "user", "first"), (None, 1, "user", "lost"), (-7, 0, "user", "hi")]


def test_tree_matches_a_plain_version(spark, rows):
    rng = random.Random(1)
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = prefixes.prefix_tree(turns.selectExpr("*", "'clash' as value", "1 as depth", "2 as key"))
    assert {tuple(r) for r in found.collect()} == plain_tree(rows)


def test_no_conversations_give_no_tree(spark, rows):
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    # Two turns at most are replaced by those of a conversation that doesn't exist.
    alone = [c for c in range(21, 40) if zlib.crc32(str(c).encode()) % 4 > 0][:2]
    rows = [(c, 0, "user", "hi") for c in alone]
    assert {tuple(r) for r in prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()} == plain_tree(rows)


def test_runs_join_in_any_grouping():
    products, rng = prefixes.Products(0), np.random.default_rng(3)
    a, b, c = rng.integers(0, 1 << 63, (3, 50), dtype=np.uint64)
    m, n = rng.integers(0, 1 << 40, (2, 50))
    left = products.joined(products.joined(a, m, b), m + n, c)
    assert (left == products.joined(a, m, products.joined(b, n, c))).all()


def test_equal_keys_are_noticed(spark):
    turns = spark.createDataFrame([(1, "user", "a"), (1, "user", "b")], "key long, role string, text string")
    assert not prefixes._keys_are_unique(turns) and prefixes._keys_are_unique(turns.limit(1))
