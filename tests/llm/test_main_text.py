from __future__ import annotations

from html import escape

from made_up_prose import prose
from pyspark.sql import functions as F

from sparkwright.llm.main_text import extract, main_text

AROUND_BEFORE = """<!DOCTYPE html><html><head><title>A title</title><style>p > a {color: red}</style><script>if (a < b) document.write("<p>no</p>")</script></head>
<body class="comments-open has-sidebar"><header><h2>Site name</h2></header><div id="cookie-banner"><p>We use the cookies that are on this site for the good of you and of all of us.</p></div>
<nav><ul><li><a href="/">Home</a><li><a href='/x?a="b"'>News</a></ul></nav><div class="top ad-slot">Buy the best of all the shoes in the world and be happy with them!</div>"""
AROUND_AFTER = """<aside><h3>Read more</h3><p>The story of the man that was not at home and of his dog.</p></aside>
<form><label>Your name</label><input name=don't><textarea>text</textarea><button>Send</button></form>
<section id="comments"><article class="comment"><p>I am the first to say that it is the best of all, and that it was as good as it was for me.</p></article></section>
<footer><p>&copy; 2020 The owners of this site</p></footer></body></html>"""


def test_articles_come_back_from_made_up_pages():
    for seed in range(30):
        parts = [f"A heading & more {seed}", *(prose(seed * 9 + i, 3 + 17 * (i % 4)) for i in range(seed % 7)), "x < y, a   é\n\tend"]
        body = f"<h1>{escape(parts[0])}</h1>" + "".join(f"<p class=x title=it's>{escape(p).replace(' of ', ' <b>of</b> ')}" + "</p>" * (seed % 2) for p in parts[1:])
        expected = "\n".join(" ".join(p.split()) for p in parts)
        assert extract(f"{AROUND_BEFORE}<article><header>{body}</header><div class='ad'>An advert</div></article>{AROUND_AFTER}") == expected


def test_blocks_are_judged_without_named_elements():
    long = "It was the best of times, and it was the worst of times, as all of them said when they were in the city."
    links = "".join(f"<div><a href=/{i}>Link number {i}</a></div>" for i in range(5))
    page = f"<div>{links}</div><h2>Tale</h2><div>{long}</div><div>Short.</div><div>{long}</div><div>(c) 2020 Somebody</div>{links}"
    assert extract(page) == f"Tale\n{long}\nShort.\n{long}"
    assert extract(f"<div>{'word ' * 30}</div><div>{long}</div>") == long


def test_odd_pages(spark):
    deep = "<div>" * 20_000 + "deep" + "<p" * 5
    rows = [(1, None, ""), (2, "", ""), (3, "just text", "just text"), (4, "<p>cut <b>off<!-- never", "cut off"), (5, deep, "deep"), (6, "</div></p>a<br>b&amp;lt;<", "a b&lt;<"),
            (7, "<article>" + "<p>yes</p>" * 50_000, "\n".join(["yes"] * 50_000)), (8, "<script>x", "")]
    table = spark.createDataFrame([r[:2] for r in rows], "page_id long, html string").withColumn("text", F.lit("other"))
    found = {r["page_id"]: r["main"] for r in table.withColumn("main", main_text(F.col("html"))).collect()}
    assert found == {r[0]: r[2] for r in rows}
    assert table.limit(0).select(main_text(F.col("html"))).count() == 0
