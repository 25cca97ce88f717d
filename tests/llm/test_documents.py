"""Copies, languages, mixing, passages and token jobs against brute force on small rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from notecoder.llm import copies, langid, mixing, packing, passages, simhash, token_store, tokens

WORDS = ["the", "a", "Sun", "rain", "tree", "house", "runs", "blue", "over", "under", "été", "größe", "x."]


def random_text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [random_text(rng, rng.choice([1, 3, 40, 400])) for _ in range(60)]
    texts += [texts[3], texts[3].replace(" ", "\n"), texts[3] + "  ", None, "", " \t", "...", "x" * 300_000,
              random_text(rng, 9000), *[texts[5]] * 20]
    return [(i, t, None if i % 9 == 0 else "xx", None if i % 7 == 0 else f"s{i % 4}", "clash")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns bear names that the jobs use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string"
                                 ).withColumnRenamed("size", "content").repartition(5)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return tokens.tokenizer_path()


@pytest.fixture(scope="module")
def ids(rows, tokenizer) -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    return {r[0]: np.array(plain.encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4") for r in rows}


def test_copies_keep_the_longest_then_the_smallest_id(docs, rows):
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    assert {tuple(r) for r in copies.exact_copies(docs).collect()} == want
    assert copies.drop_copies(docs).count() == len(groups)


def test_repeated_rows_leave_one_document(spark):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in copies.drop_copies(twice).collect()) == [1, 2]


def test_rows_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"{name}{k}" for k in range(50)) for name in "abcd"]
    rows = [(None, texts[0], "s"), (None, texts[1], "s"), (1, texts[2], "s"), (1, texts[3], "s"), (2, texts[3], "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for stage in (copies.drop_copies, simhash.drop_near_copies):
        assert sorted((r["text"], r["doc_id"]) for r in stage(docs).collect()) == list(zip(texts, [None, None, 1, 1]))
    once = docs.limit(4)
    assert sorted(r["text"] for r in mixing.mixed_documents(once).collect()) == texts
    assert [r["taken"] for r in mixing.mixed_sizes(once).collect()] == [50] * 4


def test_long_runs_are_put_together(docs, monkeypatch):
    want = {tuple(r) for r in copies.exact_copies(docs).collect()}
    monkeypatch.setattr(copies, "RUN_ROWS", 3)
    assert {tuple(r) for r in copies.exact_copies(docs).collect()} == want


def test_masks_cover_every_three_bits():
    masks = simhash.covering_masks(3)
    assert all(any(not mask & bits for mask in masks) for bits in
               (1 << a | 1 << b | 1 << c for a, b, c in itertools.combinations(range(64), 3)))


def test_near_copies_match_all_pairs(docs, rows):
    prints = {r[0]: simhash.fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i, j in itertools.combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_languages_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "tz", "ung"], "cc": ["eau", "oux", "é"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(rng.randint(4, 40))), lang)
            for i, lang in enumerate(list(sounds) * 100)] + [(1000, None, "aa"), (1001, "12 !?", "aa"), (1002, "ka", None)]
    found = langid.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    named = {r[0]: r[2] for r in rows}
    held = [r for r in found if r["held_out"] and r["doc_id"] < 1000]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    assert held and np.mean([r["lang_pred"] == named[r["doc_id"]] for r in held]) > 0.95
    assert {r["lang_pred"] for r in found if r["doc_id"] in (1000, 1001)} == {"und"}


def test_noise_is_rejected_and_mixed_texts_stay(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "tz", "ung"], "cc": ["eau", "oux", "é"]}
    def text(*langs: str) -> str:
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for lang in langs for _ in range(rng.randint(20, 40)))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(sounds) * 150)]
    # Signs that are numbers but no letters, other signs, and letters of no known language.
    odd = [(1000, "½ ² 12", None), (1001, "", None), *[(1100 + k, " ".join("".join(rng.choices("qwxyzфжд", k=6))
                                                                       for _ in range(40)), None) for k in range(20)]]
    mixed = [(1200 + k, text("aa", "bb"), None) for k in range(20)]
    docs = spark.createDataFrame(rows + odd + mixed, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in langid.drop_unknown(docs).collect()}
    assert not kept & {r[0] for r in odd} and kept >= {r[0] for r in mixed}
    assert len(kept & set(range(450))) >= 448
    found = {r["doc_id"]: r["lang_pred"] for r in langid.identify(docs).collect()}
    assert found[1000] == found[1001] == "und"


def test_nothing_to_learn_from_gives_unknown(spark):
    none = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[2:] for r in langid.identify(none).collect()] == [("und", 0.0, False)]


def test_texts_stay_when_no_language_could_be_learned(spark):
    # A held-out document teaches nothing, though it has a label.
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 4 == 2)
    for rows in ([(1, "a text", None), (2, "12 !?", None), (3, None, None)], [(held, "a text", "xx")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        assert [r["text"] for r in langid.drop_unknown(docs).collect()] == ["a text"]


def test_targets_share_what_is_over():
    assert mixing.source_targets([10, 10, 1000]) == [30.0, 30.0, 960.0]
    assert mixing.source_targets([0, 0]) == [0.0, 0.0]


def test_permutation_takes_every_place_once():
    for size in (1, 2, 5, 64, 1000):
        taken = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 99))
        assert sorted(taken) == list(range(size))


def test_mix_meets_targets_and_repeats_itself(docs, rows):
    found = mixing.mixed_sizes(docs).collect()
    assert len(found) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in found)
    assert {tuple(r) for r in found} == {tuple(r) for r in mixing.mixed_sizes(docs.repartition(3)).collect()}
    for size, target in {(r["source_size"], r["target"]) for r in found}:
        taken = sum(r["taken"] for r in found if (r["source_size"], r["target"]) == (size, target))
        assert abs(taken - target) <= mixing.BLOCK_WORDS + 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in found)


def test_shared_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    fresh = itertools.count()
    def text(n: int) -> str:
        return " ".join(f"w{next(fresh)}" for _ in range(n))

    passage = text(51)
    rows = [(i, f"{text(rng.randint(0, 90))} {passage} {text(rng.randint(0, 90))}") for i in range(12)]
    rows += [(i, text(200)) for i in range(12, 20)] + [(20, None), (21, "short")]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(12))
    assert {r["doc_id"] for r in found if not r["removed"]} == {0}


def staying(rows: list[tuple], found: list) -> list[list[str]]:
    """The words of each text that no removed passage holds."""
    gone = {(r["doc_id"], r["first_word"] + k) for r in found if r["removed"] for k in range(r["n_words"])}
    return [[w for k, w in enumerate(text.split()) if (i, k) not in gone] for i, text in rows]


def test_one_copy_of_every_passage_stays(spark):
    p, q = (" ".join(f"{name}{k}" for k in range(120)) for name in "pq")
    rows = [(1, p), (2, f"{p} {q}"), (3, q)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert set(itertools.chain(*staying(rows, found))) == {*p.split(), *q.split()}
    assert {(r["doc_id"], r["first_doc_id"]) for r in found if r["removed"]} == {(2, 1), (3, 2)}


def test_passages_reach_to_where_the_texts_differ(spark):
    shared, line = " ".join(f"s{k}" for k in range(130)), [f"l{k}" for k in range(60)]
    changed = [*line[:29], "other", *line[30:]]
    between = " ".join(f"b{k}" for k in range(60))
    lines = "\n".join(f"one of {k} short lines" for k in range(6))
    rows = [(1, f"a b c {shared} d e"), (2, f"f {shared} {between} {shared} h"), (3, f"i\n{' '.join(line)}\nj"),
            (4, f"k l\n{' '.join(changed)}\nm"), (5, "n\nfour words a line\no"), (6, "four words a line\np"),
            (7, f"q\n{lines}\nr"), (8, f"{lines}\ns"), (9, f"t\nYes\n{' '.join(f't{k}' for k in range(90))}"), (10, "Yes\nu")]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [
        (1, 3, 130, False, 1), (2, 1, 130, True, 1), (2, 191, 130, True, 1), (3, 1, 60, False, 3),
        (4, 2, 60, True, 3), (7, 1, 30, False, 7), (8, 0, 30, True, 7)]


def test_a_passage_of_most_documents_stays_once(spark):
    rng = random.Random(11)
    common = random_text(rng, 80)
    own = [" ".join(f"w{i}-{k}" for k in range(60)) for i in range(450)]
    rows = [(i, f"{text} {common} {text[::-1]}" if i % 3 else text) for i, text in enumerate(own)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r["doc_id"] for r in found} == {i for i, _ in rows if i % 3}
    assert [r["doc_id"] for r in found if not r["removed"]] == [1] and {r["first_doc_id"] for r in found} == {1}
    assert {r["n_words"] for r in found} == {80}


def test_common_buckets_leave_two_documents_behind():
    rng = np.random.default_rng(3)
    common, left = np.zeros(0, dtype=np.int64), []
    for _ in range(4):
        keys, ids = rng.choice([5, 5, 5, -7, *range(100, 400)], 200), rng.integers(0, 50, 200)
        known, common = passages.dealt(keys, ids, common)
        assert set(keys[known]) <= {5, -7}
        left += zip(keys[~known].tolist(), ids[~known].tolist())
    assert len({i for k, i in left if k == 5}) == 2 or 5 not in common
    assert sum(k >= 100 for k, _ in left) > 700


def test_store_reads_back_every_token(spark, docs, rows, ids, tokenizer, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_tokens(docs, path, tokenizer, shard_tokens=3000)
    start, want = 0, set()
    for i, *_ in rows:
        want.add((i, start, len(ids[i]), zlib.crc32(ids[i].tobytes())))
        start += len(ids[i])
    assert {tuple(r) for r in token_store.stored_documents(spark, path).collect()} == want


def test_codes_give_any_token_without_the_others():
    values = np.random.default_rng(2).choice([0, 5, 255, 256, 50_256, 70_000, 2**32 - 1], 3000).astype("<u4")
    codes = token_store.TokenCodes(*token_store.TokenCodes.build(values))
    assert (codes.all() == values).all() and [codes[k] for k in range(3000)] == values.tolist()


def test_pieces_encode_like_whole_texts(tokenizer):
    from tokenizers import Tokenizer

    plain, own, rng = Tokenizer.from_file(tokenizer), tokens.encoder(tokens.read_definition(tokenizer)), random.Random(4)
    signs = ["a", "B", " ", "  ", "\n", "\n\n", "\t", ".", ",", "é", "'s", "1", "\0", "_", "<|endoftext|>", "中", "\x1c", "²"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 12)))
        want = plain.encode(text, add_special_tokens=False).ids + [0]
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want, repr(text)


def test_only_words_that_stand_alone_skip_the_cutting(tokenizer):
    from tokenizers import Tokenizer

    plain, own, rng = Tokenizer.from_file(tokenizer), tokens.TextEncoder(tokens.read_definition(tokenizer), 1000), random.Random(5)
    cut, whole = [], own._encode_pieces
    own._encode_pieces = lambda pieces: cut.extend(pieces) or whole(pieces)
    own.encode("Unheard words*** größer 1234%")
    assert cut == ["***", "%"] and {"Unheard", " words", " größer", " 1234", "***"} <= own.cache.keys()
    signs = ["Xy", "straße", " ", " ", "  ", "\n", "ʰ", "º", "\u0301", "я", "12", "٣", "²", "'s", "'", "-", "***", ",", "\xa0", "\0"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 12)))
        want = plain.encode(text, add_special_tokens=False).ids + [0]
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want, repr(text)


def test_packed_sequences_hold_every_piece(docs, ids, tokenizer):
    found = packing.pack(docs, tokenizer, capacity=256, keep_ids=True)
    places: dict[int, list] = {}
    for r in found.collect():
        assert bytes(r["ids"]) == ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes()
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [at for at, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 256
    total = sum(map(len, ids.values()))
    assert sum(n for held in places.values() for _, n in held) == total
    assert len(places) <= 1.05 * total / 256 + 1
    whole = packing.sequences(found).collect()
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in whole) and len(whole) == len(places)


def test_plans_hold_exactly_the_counts():
    for seed in range(100):
        rng = random.Random(seed)
        capacity = rng.choice([5, 10, 37, 64])
        counts = {rng.randint(1, capacity): rng.randint(0, 30) for _ in range(rng.randint(0, 12))}
        held: dict[int, int] = {}
        for times, lengths in packing.plan(counts, capacity):
            assert times > 0 and sum(lengths) <= capacity
            for length in lengths:
                held[length] = held.get(length, 0) + times
        assert held == {k: n for k, n in counts.items() if n}


def test_empty_tables_give_empty_results(docs, tokenizer):
    none = docs.limit(0)
    for job in (copies.exact_copies, copies.drop_copies, simhash.near_copies, langid.identify, mixing.mixed_sizes,
                mixing.mixed_documents, passages.shared_passages, lambda d: packing.pack(d, tokenizer)):
        assert job(none).count() == 0
