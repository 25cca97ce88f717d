"""Main text of pages. All pages are made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from notecoder.llm.main_text import PageReader, main_texts


@pytest.mark.parametrize("html, text", [
    ("<article><h1>A &amp; b</h1><p><b>One.<br><p>Two\n  three</p></article><footer>no</footer>", "A & b One. Two three"),
    ("<nav><ul><li>Home</ul></nav><div>x<b>y</b>z</div><p>w", "xyz w"),
    ("<article><p>a<div class='reader-comments'><article><p>me too</article></div>b</article>c", "a b"),
    ("<header>top</header><main><header>t</header><p>m</main>", "m"),
    ("<article><header><h1>Title</h1></header>body</article>", "Title body"),
    ('<p>a<span class="ad">buy <span>now</span>!</span>b <a title="x>y" href=z>c</a>', "ab c"),
    ("<script>if (a</b) '<p>no</p>'</script><style>p{}</style><title>no</title>yes", "yes"),
    ("1 < 2 &lt; 3 <!-- no --> <?no?> </>4", "1 < 2 < 3 4"),
    ("<form><input>no</form><table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
    ("a<!-- never closed <p>b", "a"), ("", ""), ("<", "<"), ("a<p", "a"), ("a</div></p>b", "a b"), ("&am &quot;", '&am "'),
    ("<ARTICLE><P ID=main>a b</ARTICLE>", "a b"),
])
def test_pages_are_read(html, text):
    assert PageReader(html).text() == text


def test_broken_pages_take_no_longer():
    start = time.process_time()
    for part in ("<a ", '<a ">" ', "<!--", "<div>", "</div", "<p class='", "<script>", "<", "&", "<b></i>"):
        PageReader(part * 100_000)
    assert time.process_time() - start < 10


def test_templates_of_a_host_are_deleted(spark):
    rng = random.Random(4)
    def prose(n: int) -> str:
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    box, rows, want = "<div><p>Read our <i>daily</i> letter</p></div>", [], {}
    for k in range(12):
        body = prose(30)
        rows.append((k, f"https://A.example/{k}", f"{box}<p>{body}</p>{box}<section>{box}</section>"))
        want[k] = body
        rows.append((100 + k, f"https://b.example/{k}", f"<article><p>Yes.</p><p>{body}</p>{box}</article>"))
        want[100 + k] = f"Yes. {body}"
    copied = prose(40)
    for k in range(200, 212):  # the same text many times is not a template
        rows.append((k, f"https://c.example/{k}", f"<div><p>{copied}</p></div>"))
        want[k] = copied
    rows += [(300, "https://d.example/", box), (301, None, box), (302, "https://a.example", None)]
    want |= {300: "Read our daily letter", 301: "Read our daily letter", 302: ""}
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = main_texts(pages.withColumnRenamed("text", "site").repartition(3)).collect()
    assert {r["page_id"]: r["text"] for r in found} == want and len(found) == len(rows)
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert main_texts(pages.limit(0)).count() == 0
