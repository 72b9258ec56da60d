"""Main text of web pages: the article, without what surrounds it.

A page is cut into blocks, the runs of text between block-level tags, and each block is judged twice.

1. By itself: text in menus, page headers and footers, sidebars, notices, adverts, forms and reader
   comments isn't content, nor are neighbouring blocks made of links, nor copyright lines.  A block of
   some length with few links and enough stop words is content, and one with too few isn't.
2. By its neighbours: short blocks, headings, single links, and within an article also those without stop words,
   such as tables and code, take the label of the nearest block that the first pass decided.
   Blocks of the same article come before others.  If no block is decided, all are content.

The thresholds follow Pomikálek's "Removing Boilerplate and Duplicate Content from Web Corpora".
"""

from __future__ import annotations

import re
from html import unescape
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import load_table, ship_package

#: Blocks of fewer characters are too short to judge by themselves.
SHORT = 70
#: Share of stop words from which a longer block is content, and share of linked characters from which it is a link.
STOP_WORDS, LINKED = 0.15, 0.4

#: Frequent function words: English, German, French, Spanish, Italian, Portuguese, Dutch, Russian, and those written without spaces.
STOP_LIST = frozenset("""
the of and to in a is that it for was on are as with his they at be this from have or by not but what all were when we there can an which their if will each about how up out them then so no
der die das und in zu den von mit ist im sich auf für nicht ein eine als auch es an aus er hat dass sie nach wird bei einer um am sind noch wie einem über so zum war haben nur oder aber vor zur bis
le la les de des un une et est en que qui dans du pour pas au sur plus par ce avec il ne se sont mais ou son sa ses cette comme nous vous on aux être elle leur si tout
el los las del y que es por con para se no una su al lo como más pero sus o este sí porque esta entre cuando muy sin sobre también me hasta hay donde quien desde todo nos
il gli di che è per non sono con si da come ma anche più nel della dei alla questo ha
os as do da dos das em um uma não mais foi ao pelo pela são tem
het een van dat op te zijn voor met niet aan er ook als bij door maar dan nog
и в не на я что он с как это по но они мы из у к за от так же для вы все
的 了 是 在 和 有 我 不 这 他 の に は を た が で て と も
""".split())

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"'=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[\"'=])*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))|\shidden(?=[\s>=])""", re.I)
WORD = re.compile(r"[぀-ヿ一-鿿]|[^\W\d_]+")
COPYRIGHT = re.compile(r"©|\(c\)\s*\d|copyright|all rights reserved", re.I)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Blocks that end where one of these begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}} | {h: HEADINGS for h in HEADINGS}
SURROUNDING = frozenset("nav footer aside form menu dialog".split())
#: Names of classes, ids and roles that mark what surrounds an article.
NAMES = frozenset("""
ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
alert alertdialog consent cookie cookies gdpr modal notice notices notification popup newsletter subscribe subscription paywall
nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer contentinfo copyright
sidebar sidenav aside complementary widget widgets related recommended share sharing social login signup search
comment comments commentlist disqus replies respond reviews""".split())


def surrounds(tag: str, attributes: str, within_article: bool) -> bool:
    """Whether an element is a menu, an advert, reader comments or the like."""
    if tag in SURROUNDING or tag == "header" and not within_article:
        return True
    for found in NAMED.finditer(attributes):
        value = found[1] or found[2] or found[3]
        if value is None:
            return True
        for name in value.lower().split():
            parts = re.split("[-_]+", name)
            if within_article and "header" in parts:
                continue
            if tag in ("html", "body", "main", "article"):
                parts = [name]  # such as "comments-open", which describes the page
            if parts[0] not in ("has", "no", "with") and (parts[0] in NAMES or parts[-1] in NAMES):
                return True
    return False


def blocks(html: str) -> list[tuple[str, int, bool, int, bool]]:
    """The page's texts in order: (text, linked characters, whether it surrounds the article, article, heading)."""
    found, text, linked, link = [], [], 0, False
    # Open elements: (tag, within what surrounds the article, number of the article they are in).
    opened, articles, at = [("", False, 0)], count(1), 0

    def add(piece: str):
        nonlocal linked
        if piece:
            piece = unescape(piece)
            text.append(piece)
            linked += link and len("".join(piece.split()))

    def end():
        nonlocal linked
        whole = " ".join("".join(text).split())
        if whole:
            found.append((whole, linked, opened[-1][1], opened[-1][2], opened[-1][0] in HEADINGS))
        text.clear()
        linked = 0

    depth: dict[str, int] = {}
    for tag in TAG.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            link = not tag[2]
        elif name == "br" or tag[1]:
            text.append(" ")
        elif name in BLOCKS:
            end()
            if tag[2]:
                # An end tag without a beginning changes nothing.
                while depth.get(name):
                    last = opened.pop()[0]
                    depth[last] -= 1
                    if last == name:
                        break
                continue
            while name in ENDED_BY.get(opened[-1][0], ()):
                depth[opened.pop()[0]] -= 1
            if name == "hr":
                continue
            _, outside, article = opened[-1]
            outside = outside or surrounds(name, tag[4], article > 0)
            if name in ("article", "main") and not article:
                article = next(articles)
            opened.append((name, outside, article))
            depth[name] = depth.get(name, 0) + 1
    add(html[at:])
    end()
    return found


def judged(found: list[tuple[str, int, bool, int, bool]]) -> list[bool]:
    """Whether each block is content."""
    links = [linked > LINKED * len(text) for text, linked, *_ in found]
    labels: list[bool | None] = []
    for i, (text, _, outside, article, heading) in enumerate(found):
        if outside or links[i] and (i and links[i - 1] or links[i + 1:i + 2] == [True]) or len(text) < 3 * SHORT and not article and COPYRIGHT.search(text):
            labels.append(False)
        elif links[i] or heading or len(text) < SHORT:
            labels.append(None)
        else:
            own = WORD.findall(text.lower())
            enough = sum(word in STOP_LIST for word in own) >= STOP_WORDS * max(1, len(own))
            labels.append(True if enough else None if article else False)

    def nearest(order) -> list[tuple[int, bool] | None]:
        """The last decided block of the same article in this order, for every block."""
        last, near = {}, [None] * len(found)
        for i in order:
            article = found[i][3]
            near[i] = last.get(article)
            # What surrounds an article says nothing about blocks within it.
            if labels[i] is not None and not (found[i][2] and article):
                last[article] = i, labels[i]
        return near

    before, after = nearest(range(len(found))), nearest(range(len(found) - 1, -1, -1))
    result = []
    for i, label in enumerate(labels):
        if label is None:
            near = [(abs(i - x[0]), later != found[i][4], x[1]) for later, x in ((False, before[i]), (True, after[i])) if x]
            # Of two equally near ones, a heading belongs to the next and other blocks to the last.
            label = min(near)[2] if near else True
        result.append(label)
    return result


def extract(html: str | None) -> str:
    """The main text of one page, a line for each block; empty if there is none."""
    found = blocks(html or "")
    return "\n".join(block[0] for block, content in zip(found, judged(found), strict=True) if content)


def main_text(html: Column) -> Column:
    """The main text of a column of pages; null pages are empty."""
    return F.arrow_udf(lambda pages: pa.array([extract(page) for page in pages.to_pylist()], pa.string()), "string")(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length."""
    ship_package(spark)
    pages = load_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
