"""Archives read back as written, and articles without what stands around them."""

from __future__ import annotations

import base64
import hashlib
import random
import tracemalloc
from collections import defaultdict

import pytest

from cardlake.llm import html_templates, warc

SCHEMA = "page_id long, url string, html string, host string, text string"


def _pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "h", "t") for i, u, h in rows], SCHEMA)


def test_archives_round_trip(spark, scratch):
    tricky = "<p>a</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\r"
    rows = [(1, "http://a/1", tricky), (2, "http://a/2\r\nX: y", "é"), (3, None, tricky), (4, "u", None), (5, "u", ""), (5, "u", "")]
    warc.write_archives(_pages(spark, rows), scratch + "/out")
    found = sorted((r["page_id"], r["record_type"], r["payload_bytes"], r["payload_digest"], r["refers_to"], r["payload"])
                   for r in warc.read_archives(spark, scratch + "/out").collect())
    last = {h or "": i for i, _, h in rows}
    want = []
    for i, _, h in rows:
        raw = (h or "").encode()
        first = last[h or ""] == i
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want.append((i, "response" if first else "revisit", len(raw), digest, None if first else last[h or ""], h or "" if first else None))
    assert found == sorted(want)


def test_damaged_record_is_an_error():
    with pytest.raises(ValueError):
        list(warc.parse_records([b"WARC/1.1", b"Content-Length: 2", b"", b"abc"]))


def test_articles(spark):
    page = (
        '<html><head><title>T</title><script>var x="</p>";</script></head><body><nav><a href="/">menu</a></nav>'
        '<div class="site ad-box">buy</div><div class="cookie notice">ok?</div><div id="post-{i}"><h1>Head {i}</h1>'
        "<p>one &amp;\n two<br><p><b>three</b> 1 < 2<!-- no --></div><div class='comments'><p>reader</p></div>"
        "<footer>&copy;</footer></body></html>"
    )
    rows = [(i, f"http://host/{i}", page.replace("{i}", str(i))) for i in range(4)]
    rows += [(7, None, None), (8, "http://host/8", ""), (9, "bad url", "<p>alone <script>open"), (9, "bad url", "<p>alone <script>open")]
    found = sorted((r["page_id"], r["text"]) for r in html_templates.extract(_pages(spark, rows)).collect())
    assert found == [(i, f"Head {i}\n\none & two\n\nthree 1 < 2") for i in range(4)] + [(7, ""), (8, ""), (9, "alone"), (9, "alone")]
    assert html_templates.extract(_pages(spark, rows).limit(0)).collect() == []


def test_headline_and_lead_outside_the_body_container(spark):
    page = (
        "<body><div class='top'>The Daily Page</div><article><h1>Head {i}</h1><p>Lead {i}</p><div class='body'><p>"
        + "text {i} " * 40 + "</p></div></article><div class='end'>All rights reserved</div></body>"
    )
    rows = [(i, f"http://host/{i}", page.replace("{i}", str(i))) for i in range(4)]
    # One page alone, mostly a list, and two copies of an article that differ in their date.
    rows.append((4, "http://single/", "<article><h1>Head</h1><ul><li>" + "item " * 40 + "</ul><p>End</article>"))
    rows += [(i, f"http://copies/{i}", f"<div>{i} May</div><article><p>" + "same " * 40 + "</article>") for i in (5, 6)]
    found = {r["page_id"]: r["text"] for r in html_templates.extract(_pages(spark, rows)).collect()}
    assert found == {i: f"Head {i}\n\nLead {i}\n\n" + " ".join([f"text {i}"] * 40) for i in range(4)} | {
        4: "Head\n\n" + " ".join(["item"] * 40) + "\n\nEnd"
    } | {i: f"{i} May\n\n" + " ".join(["same"] * 40) for i in (5, 6)}


@pytest.mark.parametrize("around", ['<body class="no-sidebar">', '<main class="with-sidebar">', '<article class="post has-comments">', '<div id="search-page">'])
def test_a_word_in_the_class_of_the_whole_discards_no_article(around):
    page = around + "<h1>Head</h1><p>" + "text " * 20 + '</p><div class="sidebar">links</div>'
    assert [text for _, text in html_templates.blocks(page)[0]] == ["Head", " ".join(["text"] * 20)]


def test_a_long_advert_beside_a_short_article_is_left_out():
    page = '<div class="ad">' + "buy " * 20 + "</div><article><p>short</article>"
    assert [text for _, text in html_templates.blocks(page)[0]] == ["short"]


def test_menus_and_notices_without_telling_names_are_template(spark):
    page = (
        "<body><div><a>Home</a> <a>Sport</a></div><div><ul><li>News<li>Money</ul></div><div><h1>Head {i}</h1><p>"
        + "text {i} " * 20 + "</p></div><div>Buy our paper</div></body>"
    )
    rows = [(i, f"http://host/{i}", page.replace("{i}", str(i))) for i in range(4)]
    found = {r["page_id"]: r["text"] for r in html_templates.extract(_pages(spark, rows)).collect()}
    assert found == {i: f"Head {i}\n\n" + " ".join([f"text {i}"] * 20) for i in range(4)}


def test_parts_of_an_article_with_names_like_asides_stay():
    page = (
        "<article><header><h1>Head</h1></header><p>" + "text " * 30 + '</p><div class="share-price-table">1.20</div>'
        '<blockquote class="social">quote</blockquote><div class="comments-list">reader</div><div class="ad">buy</div></article>'
    )
    assert [text for _, text in html_templates.blocks(page)[0]] == ["Head", " ".join(["text"] * 30), "1.20", "quote"]


def test_memory_follows_the_size_of_a_page_with_unclosed_containers():
    tracemalloc.start()
    found, containers = html_templates.blocks('<div class="ad x">a' * 10_000)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (len(found), len(containers)) == (5000, 10_001)
    assert peak < 20_000_000


def test_templates_equal_comparing_occurrences_page_by_page(spark):
    draw = random.Random(11)
    parts = ["<div>menu</div>", "<div class=a>note</div>", "<section>x<div>deep</div></section>", "<ul><li>one</ul>", "<div>{i}</div>", "<p>{i}</p>"]
    rows = [(i, f"h{draw.randint(0, 12)}", "".join(draw.choices(parts, k=draw.randint(1, 6))).replace("{i}", str(i % 50))) for i in range(90)]
    hosts = defaultdict(dict)
    for _, host, page in rows:
        tokens, text = html_templates._tokens(page)
        counts = [(t["token"], t["text"], t["times"]) for t in tokens]
        hosts[host][text] = min(counts, hosts[host].get(text, counts), key=lambda c: [(token, times, text) for token, text, times in c])
    want = {}
    for host, pages in hosts.items():
        vectors, classes = defaultdict(dict), defaultdict(list)
        for text, counts in pages.items():
            for token, is_text, times in counts:
                vectors[token, is_text][text] = times
        for token, vector in vectors.items():
            classes[frozenset(vector.items())].append(token)
        want[host] = sorted(
            token for vector, tokens in classes.items() for token, is_text in tokens
            if is_text and not all(t for _, t in tokens) and {n for _, n in vector} == {1} and len(vector) > 1 and 2 * len(vector) >= len(pages)
        )
    docs = spark.createDataFrame([(h, p) for _, h, p in rows], "host string, html string")
    found = {r["host"]: sorted(r["fixed"]) for r in html_templates.deduce_templates(docs).collect()}
    assert found == {host: tokens for host, tokens in want.items() if len(hosts[host]) > 1}
    assert any(found.values())
