"""The corpus pipeline from end to end on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

LANGUAGES = {"en": "the cat sat under a green tree while rain fell on every roof of our old town".split(),
             "de": "die katze sitzt unter einem grünen baum während regen auf jedes dach unserer stadt fällt".split()}


def made_up(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(LANGUAGES[lang]) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(3)
    rows = []
    for k in range(160):
        lang = "de" if k % 3 else "en"
        rows.append((k, made_up(rng, lang, rng.choice([9, 60, 300])), lang, f"s{k % 5}" if k % 7 else None))
    near = rows[5][1].split()
    near[0] = "dog"
    rows += [(200, rows[2][1], "de", "s1"), (201, rows[2][1] + " \n", None, "s2"), (None, rows[8][1] + " x", "de", "s1"),
             (202, None, "en", "s0"), (203, "", "en", "s0"), (204, "½ ² 12 %", None, "s0"),
             (205, made_up(rng, "en", 20_000), "en", "s4"), (7, made_up(rng, "de", 80), "de", "s3")]
    path = str(tmp_path_factory.mktemp("pipeline"))
    # The extra columns bear names that the stages use themselves.
    spark.createDataFrame([(*r, len(r[1] or ""), "clash", "clash", "clash") for r in rows],
                          "doc_id long, text string, lang string, source string, n_chars long, spans string, "
                          "_row string, size string").repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_keep_columns_and_whole_texts(spark, folder, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, originals = {}, {" ".join((r["text"] or "").split()) for r in docs.collect()}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        out = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
        kept[name] = docs.collect()
        if name != "best-fit packing":
            assert docs.columns == columns
            assert all(any(" ".join(r["text"].split()) in text for text in originals) for r in kept[name])
    texts = [r["text"] for r in kept["language ID"]]
    assert None not in texts and "" not in texts and "½ ² 12 %" not in texts and len(texts) == 165
    assert len(kept["exact dedup"]) == 163
    assert None in {r["doc_id"] for r in kept["exact dedup"]}
    assert 0 < len(kept["SimHash near-dedup"]) <= 163
    assert all(r["n_tokens"] <= 2048 for r in kept["best-fit packing"])


def test_run_reads_the_folder_and_survives_an_empty_table(spark, folder, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 0
