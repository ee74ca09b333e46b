"""Page archive, article text and nearest vectors, on made-up rows with odd ones among them."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermend.llm import archive, articles, neighbours

PAGE = "page_id long, url string, html string, digest int"


def test_archive_round_trip(saved):
    big, other = "é" * 600, "x" * 2_000
    rows = [(1, "http://a/ b", big, 0), (5, None, big, 0), (3, "c", big, 0), (4, "d", "small", 0), (6, "e", "small", 0),
            (7, "f", None, 0), (8, "g", "", 0), (9, "h", other, 0), (9, "h", other, 0), (None, "i", f"{other}\r\n\r\n", 0)]
    records = archive.read_archive(archive.write_archive(saved(rows, PAGE)))
    made = records.withColumn("record", archive.warc_record(*[records[c] for c in ("header", "record_type", "payload")]))
    found = made.collect()
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found if r["page_id"] != 9)
    assert kinds == [(0, "response", None), (1, "revisit", 5), (3, "revisit", 5), (4, "response", None),
                     (5, "response", None), (6, "response", None), (7, "response", None), (8, "response", None)]
    assert sorted((r["record_type"], r["refers_to"]) for r in found if r["page_id"] == 9) == [("response", None), ("revisit", 9)]
    sent = {page_id: (html or "").encode() for page_id, _, html, _ in rows}
    for row in found:
        head, _, body = bytes(row["record"]).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert bytes(row["payload"]) == sent[row["page_id"]] and body[length:] == b"\r\n\r\n"
        assert hashlib.sha1(sent[row["page_id"]]).hexdigest().encode() in head
        assert body[:length] == (b"" if row["record_type"] == "revisit" else sent[row["page_id"]])


PAGE_TEXT = """<html><head><title>No</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<nav><a href="/">Home, sweet, home</a></nav><div class="cookie-notice">We use cookies, sorry.</div>
<div id=content><h1>A &amp; B</h1><p>First,  with <b>bold</b>\n and <a href=x>a link</a>, more text.<p>Second&nbsp;one &lt;here&gt;.
<ul><li>an item<li>another</ul><form><input>Search</form><script>if (a < b) {"</p>"}</script><div class='ad'>Buy</div></div>
<div class="comments"><p>Nice, really, nice, comment, this, is.</p></div><aside>Aside</aside><footer>Foot</footer>"""


def test_archive_is_read_from_its_headers(saved):
    made = archive.write_archive(saved([(4, "a", "one", 0), (5, "b", "two", 0)], PAGE))
    other = F.encode(F.replace(F.decode("header", "UTF-8"), F.lit("urn:page:4>"), F.lit("urn:page:44>")), "UTF-8")
    found = archive.read_archive(archive.Archive(made.headers.withColumn("header", other), made.payloads))
    assert sorted(r["page_id"] for r in found.collect()) == [5, 44]


def test_article_text():
    assert articles.main_text(PAGE_TEXT) == "A & B\nFirst, with bold and a link, more text.\nSecond one <here>.\nan item\nanother"
    assert articles.main_text("<nav>only a menu</nav>") == ""
    assert articles.main_text("plain, text < 5") == "plain, text < 5"
    assert articles.main_text("<article><header><h1>T</h1></header><p>x</article><footer>f") == "T\nx"


def test_articles_keep_parts_with_telling_names():
    kept = ['<p id="related-work">Related work, in short.</p>', '<div class="share-price"><p>Shares fell, then rose.</p></div>',
            '<div class="has-sidebar"><p>Wide text, mostly.</p></div>']
    gone = ['<div class="comment-list"><p>I disagree, strongly.</p></div>', '<div class="x site-footer">Imprint</div>',
            '<div role="navigation">Home</div>', '<div id="ad">Buy, buy!</div>']
    page = "<article><p>One, two, three.</p>" + "".join(kept + gone) + "</article>"
    assert articles.main_text(page) == "One, two, three.\nRelated work, in short.\nShares fell, then rose.\nWide text, mostly."


def test_deeply_nested_and_unclosed_pages_take_linear_time():
    start = time.perf_counter()
    page = "<div>" * 50_000 + "<p>deep, text" * 2_000 + "</span></section>" * 50_000
    assert articles.main_text(page).count("deep") == 2_000
    assert time.perf_counter() - start < 20


def test_articles_keep_rows(saved):
    rows = [(1, "u", "<p>a</p>", 1), (1, "u", "<p>a</p>", 1), (2, None, None, 1), (None, "v", "", 1)]
    found = articles.extract_articles(saved(rows, "page_id long, url string, html string, text int"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in found.collect()) == [
        (0, "", 0), (1, "a", 1), (1, "a", 1), (2, "", 0)]


def nearest(rows, k):
    found = []
    kept = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v
            and np.isfinite(v).all() and any(v)]
    for at, (query, vector) in enumerate(kept):
        if query % 20 == 0:
            others = sorted((-float((vector * other).sum()), i) for j, (i, other) in enumerate(kept) if j != at)
            found += [(query, rank, i, round(-score, 9)) for rank, (score, i) in enumerate(others[:k], 1)]
    return sorted(found)


def test_exact_search_matches_brute_force(saved, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 9)
    draw = random.Random(6)
    rows = [(k, [draw.gauss(0, 1 + k % 3) for _ in range(6)]) for k in range(600)]
    rows += [(k, [1.0, 2.0, 0.0, 0.0, 1.0, 0.5]) for k in range(600, 660)]
    rows += [(700, None), (720, []), (740, [0.0] * 6), (760, [1.0, None] + [0.0] * 4), (780, [float("nan")] + [1.0] * 5), (None, [1.0] * 6)]
    table = saved(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, k=5, reach=1.0, shard_rows=200).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in found) == nearest(rows, 5)


@pytest.mark.parametrize("reach", [1.0, neighbours.REACH])
def test_equal_inner_products_go_to_the_smaller_id(saved, monkeypatch, reach):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    draw = random.Random(7)
    rows = [(k, [float(draw.randrange(-2, 3)) for _ in range(3)]) for k in range(500)]
    draw.shuffle(rows)
    found = neighbours.nearest_vectors(saved(rows, "vec_id long, embedding array<double>"), k=7, reach=reach, shard_rows=180).collect()
    got, expected = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found), nearest(rows, 7)
    if reach == 1:
        assert got == expected
    else:
        assert len(set(got) & set(expected)) >= 0.9 * len(expected)


def test_default_reach_finds_nearly_all(saved, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 32)
    draw = random.Random(8)
    rows = [(k, [draw.gauss(0, 1) for _ in range(12)]) for k in range(3000)]
    found = neighbours.nearest_vectors(saved(rows, "vec_id long, embedding array<double>"), shard_rows=1500).collect()
    expected = {row[0::2] for row in nearest(rows, 20)}
    assert len(expected & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(expected)


def test_few_and_no_candidates(saved):
    schema = "vec_id long, embedding array<float>"
    assert neighbours.nearest_vectors(saved([(0, [1.0, 0.0]), (1, [0.5, 0.5])], schema)).count() == 1
    assert neighbours.nearest_vectors(saved([], schema, files=1)).count() == 0
