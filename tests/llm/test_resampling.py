"""Importance resampling against a plain version. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from notecoder.llm import resampling


def lowered(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_checksums_match_the_library_for_every_length():
    rng = random.Random(1)
    words = [rng.randbytes(n) for n in [*range(70), *range(70), 5000]]
    assert resampling.crc32_all(words).tolist() == [zlib.crc32(w) for w in words]
    assert resampling.crc32_all([]).tolist() == []


def test_draw_matches_a_plain_version(spark):
    rng = random.Random(2)
    words = ["Été", "sun", "SUN", "rain1", "x-y", "中文", "tree", "it's", "\x1f", "a_b"]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 19, 20, 50]))) for _ in range(400)]
    texts += [None, "", "...", "long" * 5000, texts[0]]
    docs, wanted = list(enumerate(texts)), ["Rain1 tree", "tree tree", None, "中文 été"]
    s = Counter(zlib.crc32(w.encode()) % 10000 for _, t in docs for w in lowered(t))
    t = Counter(zlib.crc32(w.encode()) % 10000 for text in wanted for w in lowered(text))
    total, target = sum(s.values()) + 10000, sum(t.values()) + 10000
    want, long_enough = {}, []
    for i, text in docs:
        found = lowered(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * target)))
                     for b in (zlib.crc32(w.encode()) % 10000 for w in found))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[i] = [i, len(found), weight, score, None]
        if len(found) >= 20:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[:10 * len(long_enough) // 100], 1):
        want[i][4] = rank
    rows = spark.createDataFrame([(*d, "clash", "clash") for d in docs], "doc_id long, text string, rank string, n string")
    found = resampling.resample(rows.repartition(7), spark.createDataFrame([(w,) for w in wanted], "text string"))
    assert sorted(map(list, found.collect())) == sorted(want.values())


def test_longer_runs_are_features_too():
    assert resampling.features("A b, c", 2) == (3, [b"a", b"b", b"c", b"a b", b"b c"])


def test_odd_ids_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)] + [(k, text) for k in range(2, 19)],
                                 "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resample(none, docs).count() == 0
    found = resampling.resample(docs, none).collect()
    assert len(found) == 20 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
