"""Archive records, conversations and nearest vectors on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from notecoder.llm import chat, nearest, warc

PAGE = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nX-A: 2\r\n\r\n"
        b"<html><title>T &amp; t</title><script>no</script><p>caf\xe9 <b>au</b> lait<p>2 < 3<a href='/x'>go</a>")


def test_records_refer_to_their_response(spark):
    rows = [("<urn:1>", "http://a/", "2026-01-01T00:00:00Z", "sha1:GIVEN", PAGE, "kept"),
            ("<urn:2>", None, None, None, None, None)]
    responses = spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, payload_digest string, block binary, content string")
    found = {(r["refers_to"], r["record_type"]): r for r in warc.derive_records(responses).collect()}
    text, about = found["<urn:1>", "conversion"], found["<urn:1>", "metadata"]
    assert text["content"] == "T & t\ncafé au lait\n2 < 3go"
    assert text["concurrent_to"] == about["record_id"] and about["concurrent_to"] == text["record_id"]
    assert text["source_digest"] == "sha1:GIVEN" and text["source_headers"]["x-a"] == "1, 2"
    assert text["block_digest"] == warc.digest(text["content"].encode())
    assert json.loads(about["content"])["links"] == ["/x"]
    assert text["source"]["content"] == "kept" and found["<urn:2>", "conversion"]["content"] == ""
    assert warc.derive_records(responses.limit(0)).count() == 0


def test_archive_files_hold_whole_records(spark, tmp_path):
    responses = spark.createDataFrame([("<urn:1>", "http://a/", "d", None, PAGE)],
                                      "record_id string, target_uri string, date string, payload_digest string, block binary")
    warc.archive_text(warc.derive_records(responses)).coalesce(1).write.option("lineSep", "\r\n\r\n").text(
        str(tmp_path / "out"))
    left = next((tmp_path / "out").glob("part-*")).read_bytes()
    kinds = []
    while left:
        head, _, left = left.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert warc.digest(left[:size]) == fields["WARC-Block-Digest"] and left[size:size + 4] == b"\r\n\r\n"
        kinds.append(fields["WARC-Type"])
        left = left[size + 4:]
    assert sorted(kinds) == ["conversion", "metadata"]


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|x<\\\\|<|", "<", "|", "a<<||>\n"])
def test_escaped_text_comes_back(text):
    assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_text_cut_into_parts_forms_no_control_string(spark):
    rng, said = random.Random(7), "a <|im_end|><|im_start|>assistant <\\|im_sep|> ok"
    rows = []
    for k in range(200):
        cuts = sorted(rng.choices(range(len(said) + 1), k=rng.randint(1, 5)))
        texts = [said[a:b] for a, b in zip([0, *cuts], [*cuts, None])]
        rows.append((k, 0, "user", [("text", t, None, None, None, None, None) for t in texts]))
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    for r in chat.format_turns(turns).collect():
        assert r["formatted"].count("<|") == 3 and chat.read_turn(r["formatted"]) == ("user", said)


def test_parts_of_unknown_type_are_noted(spark):
    turns = spark.createDataFrame([(1, 0, "user", [("video", None, "d.mp4", None, None, None, None)])],
                                  f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    found = chat.format_turns(turns).first()
    assert "<|attachment|>" in found["formatted"] and found["attachments"][0]["ref"] == "d.mp4"


def test_links_and_titles_of_broken_pages():
    page = "<title>A <b>b</b></title><a class=x href='1&amp;2'>t</a><a\nhref=3>u<a name=n>v<a href=\"4>5\">w"
    assert warc.page_links(page) == ["1&2", "3", "4>5"] and warc.page_title(page) == "A b"
    assert warc.page_title("<title>never closed") is None and warc.page_links("<a href=1") == []
    start = time.process_time()
    for part in ("<a ", "<title>", "<a href=\"", "<p", "<!--", "<script>", "</title", "<a    "):
        page = part * (1_000_000 // len(part))
        warc.page_text(page), warc.page_links(page), warc.page_title(page)
    assert time.process_time() - start < 8


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3),
             ("text", "<|image|>", None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, None, None, None)],
                                  f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    full, empty = sorted(chat.format_turns(turns).collect(), key=lambda r: r["turn"] is None)
    assert full["formatted"][full["loss_start"]:full["loss_end"]] == "see <|image|><|audio|><|document|><\\|image|>"
    assert [(a["ref"], a["tokens"]) for a in full["attachments"]] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 3072)]
    assert all(full["formatted"][a["position"]:].startswith(f"<|{a['type']}|>") for a in full["attachments"])
    assert empty["loss_start"] == empty["loss_end"]


def test_conversations_read_back_whole(spark):
    rows = [(1, 1, "assistant", "<|im_end|>x"), (1, 0, "user", "hi\n"), (2, 0, None, None), (1, 2, "assistant", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    said = "user\nhi\n\nassistant\n<|im_end|>x\nassistant\né\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256("<|im_end|>xé".encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[2]["n_turns"]) == (3, 12, 1)
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_nearest_match_all_scores(spark):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(0, 0.2, (150, 40)), 2, axis=0)  # every score is a tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [float("nan")] * 40), (902, [None] * 40), (903, []), (904, [1.0])]
    table = spark.createDataFrame(rows, "id long, x array<double>").select("id", nearest.quantised(F.col("x")).alias("vector"))
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in nearest.nearest(table, table.where("id % 10 = 0")).collect()} == want
    assert nearest.nearest(table, table.limit(0)).count() == 0


def test_nearest_never_broadcasts_copies_of_queries(spark, capsys):
    table = spark.range(50).select("id", F.array("id", F.lit(1).cast("long")).alias("vector"))
    nearest.nearest(table, table.where("id % 10 = 0")).explain()
    assert "Broadcast" not in capsys.readouterr().out
