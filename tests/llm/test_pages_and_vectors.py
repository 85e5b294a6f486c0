"""Page text, archive audits and vector search on small tables."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.llm import page_text, top_k_search, warc_audit


def test_article_text_of_all_pages(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    found = {r.page_id: r for r in page_text.extract_text(pages).collect()}
    for page in pages.collect():
        article = re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]+>", "", b)).split()) for b in re.split(r"</?(?:h1|p)>|<br>", article))
        text = "\n".join(b for b in blocks if b)
        assert (found[page.page_id].text, found[page.page_id].n_chars) == (text, len(text))


# Made up for the test: a page with much that is not article text.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>top</header><nav><a>menu</a></nav><div class="cookie-notice">cookies</div>
<main><article><h1>Head &amp; line</h1><p>One <b>bo</b>ld<p>two&nbsp; three<br>four</p><script>if (a<b) "<p>";</script><form>mail</form><!-- x --></article>
<section class="comments"><p>reader</p></section></main><aside>side</aside><footer>foot</footer></body></html>"""


def test_text_of_odd_pages(spark):
    rows = [(1, "http://a.org/1", PAGE, "t"), (1, "http://a.org/1", PAGE, "t"), (2, None, None, None), (3, "", "", None), (None, "x", "plain < text", None), (5, "http://b.org", "<div>only</div><p>blocks", None)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 6 and texts == {1: "Head & line\nOne bold\ntwo three four", 2: "", 3: "", None: "plain < text", 5: "only\nblocks"}
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_template_text_of_plain_elements_is_left_out(spark):
    """Made up for the test: a host without article elements whose header and notice repeat on every page."""
    notice = "We changed our terms of use, please read them before you go on. " * 20
    story = lambda k: "\n".join(" ".join(f"w{k}x{j}y{i}" for i in range(30)) for j in range(3))
    page = lambda k: (
        f"<html><body class='p{k} has-sidebar'><div>My site</div><div>{notice}</div><div id=box><h1>Title {k}</h1><div id=story><p>"
        + story(k).replace("\n", "</p><p>") + f"</p></div></div><div id=more>See page {k + 1}</div><div>All rights reserved</div></body></html>"
    )
    rows = [(k, f"http://plain.org/{k}", page(k)) for k in range(12)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Title {k}\n{story(k)}" for k in range(12)}


@pytest.mark.parametrize("body", ["<body class='has-sidebar'>{}</body>", "<body><div class='no-comments share-enabled'>{}</div></body>"])
def test_names_around_the_article_do_not_count(body):
    """Made up for the test: layout options named in the classes of the page and its wrapper."""
    for story in ("<article><p>story</p><div class=share>tweet</div></article>", "<div><p>story</p></div>"):
        assert page_text.main_text("<html>" + body.format("<nav>menu</nav>" + story) + "</html>") == "story"


@pytest.mark.parametrize("count", [4, 5, 12])
def test_text_that_all_articles_share_stays(spark, count):
    """Made up for the test: articles that begin with the same sentence, with ids made from their headings."""
    page = lambda k: (
        f"<html><body><nav>menu</nav><div class=note>Same notice</div><article><h1>Title {k}</h1><p title=don't>Our reporter writes:</p>"
        f"<h2 id='related-work'>Related work</h2><h2 id=header-files>Header files {k}</h2><p id='comments-1' class='share'>Story {k} " + f"w{k} " * 40 + "</p>"
        "<div class='related'>Read on</div></article><footer>foot</footer></body></html>"
    )
    rows = [(k, f"http://news.org/{k}", page(k)) for k in range(count)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        k: f"Title {k}\nOur reporter writes:\nRelated work\nHeader files {k}\nStory {k} " + " ".join([f"w{k}"] * 40) for k in range(count)
    }


def test_unfinished_tags_do_not_stall():
    assert page_text.main_text("<p " + 'a="b" ' * 5000) != ""
    assert page_text.main_text("<p>a <b title='x > y'>c</b> 3 < 4") == "a c 3 < 4"


def direct_search(rows, k=5):
    kept = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, q in {i: v for i, v in kept if i % 50 == 0}.items():
        best = sorted((-int(q @ v), j) for j, v in kept if j != i and len(v) == len(q))[:k]
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [32_768, 100])
def test_search_equals_all_products(spark, sf01, monkeypatch, block):
    monkeypatch.setattr(top_k_search, "BLOCK_CANDIDATES", block)
    monkeypatch.setattr(top_k_search, "BLOCK_QUERIES", block // 20)
    vectors = spark.read.parquet(f"{sf01}/embeddings.parquet")
    found = top_k_search.search(vectors, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == direct_search([(r.vec_id, r.embedding) for r in vectors.collect()])


def test_search_of_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (50, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (100, [1.0, 2.0, 3.0]), (None, [9.0, 9.0]), (8, [-1.0, 0.1])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    assert sorted(map(tuple, top_k_search.search(table, F.col("vec_id") % 50 == 0).collect())) == direct_search(rows)
    assert top_k_search.search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def index(spark, rows):
    return warc_audit.index_records(spark.createDataFrame(rows, "archive string, record_id long, record string"))


def test_audit_finds_damaged_records(spark, monkeypatch):
    monkeypatch.setattr(warc_audit, "RANGE_BYTES", 64)
    rows = [(f"a{i % 3}", i, f"record {i:04} " + "x" * (i % 7)) for i in range(3000)] + [("a0", None, None), ("a1", 1, "record 0001 x")]
    # Made-up damage: one record altered, the last one of an archive lost, an archive that only the replica has.
    broken = [(a, i, r.replace("record", "recorD") if i == 1500 else r) for a, i, r in rows if i != 2999] + [("new", 1, "r")]
    found = warc_audit.audit(index(spark, rows), index(spark, broken)).collect()
    assert {(r.archive, r.record_id, r.damage) for r in found} == {("a0", 1500, "changed"), ("a2", 2999, "missing"), ("new", 1, "unexpected")}
    assert warc_audit.audit(index(spark, rows), index(spark, rows[::-1])).isEmpty()
    assert warc_audit.audit(index(spark, []), index(spark, [])).isEmpty()


def test_audit_locates_damage_that_moves_later_records(spark, monkeypatch):
    monkeypatch.setattr(warc_audit, "RANGE_BYTES", 64)
    rows = [("a", 2 * i, f"record {i:04}") for i in range(1000)]
    # Made-up damage in mid-archive: a record lost, one longer, one added, and a second one under a known record_id.
    broken = [(a, i, r + " longer" if i == 800 else r) for a, i, r in rows if i != 400] + [("a", 1201, "added"), ("a", 1400, "again"), ("a", -1, "first")]
    found = warc_audit.audit(index(spark, rows), index(spark, broken)).collect()
    assert sorted((r.record_id, r.damage) for r in found) == [(-1, "unexpected"), (400, "missing"), (800, "changed"), (1201, "unexpected"), (1400, "unexpected")]
    assert {r.record_id: r.record_offset for r in found if r.damage != "unexpected"} == {400: 200 * 11, 800: 400 * 11}


def test_resource_record_length(spark):
    row = spark.createDataFrame([("http://a.org", "é")], "url string, html string")
    assert row.select(warc_audit.resource_record(F.col("url"), F.col("html"))).first()[0].endswith("Content-Length: 2\r\n\r\né\r\n\r\n")
