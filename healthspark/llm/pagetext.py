"""Extract the main text of web pages with templates deduced per host.

Pages of one host come from a template.  Its tokens are the elements, each with those
around it, and the blocks of text at them.  A token's occurrence vector says how often it
stands on each page, and tokens with equal vectors form a class.  An element whose texts
are all in its own class says the same wherever it stands: it is part of the template, as
are notices that only one kind of page has.  An element with any other text has a slot and
is kept whole, so that near copies keep the texts they share.  Classes nest as their
elements do.  If most pages have an article element, only slots inside it count.  Menus,
forms and the like are left out by what their elements are called, also on hosts with too
few pages to tell.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.session import cut_lineage
from healthspark.sources.tables import read_table

#: Hosts whose templates are sent to every task; more are joined by host instead.
BROADCAST_HOSTS = 20_000
#: Parts into which the pages of a host are dealt for that join.
HOST_PARTS = 64
#: Share of a host's pages that have an article if its template has one.
ARTICLE_SHARE = 0.5
#: Different pages that must have an element before it counts as part of the template.
LEAST_PAGES = 3
#: Places that stand for the whole page and for its article.
PAGE, ARTICLE = 0, 1

#: Elements whose content is no text of the page.  The head needs no entry: what it may
#: hold is listed here or empty, and anything else begins the body.
RAW = "script style noscript template textarea svg iframe object canvas title".split()
#: Elements that hold other blocks and make up a page's structure.
CONTAINERS = set(
    "html body main article section div nav header footer aside form ul ol dl table figure details dialog menu "
    "fieldset select button blockquote".split()
)
#: Elements inside a line of text; any other element begins a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
LEFT_OUT = set("nav header footer aside form menu dialog select button fieldset".split())
#: Elements that hold the article whatever they are called.
NEVER_LEFT_OUT = set("html body main article".split())
#: Words in class, id or role that mark what is not the article.
LEFT_OUT_NAMES = set(
    "nav navbar navigation menu header masthead footer sidebar aside ad ads advert adverts advertisement sponsor "
    "sponsored promo banner cookie cookies consent notice notices alert popup modal newsletter subscribe signup login "
    "form search comment comments respond replies share sharing social related breadcrumb breadcrumbs pagination pager "
    "widget complementary contentinfo".split()
)
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<svg(?=[\s/])[^>]*/>|<(?P<raw>" + "|".join(RAW) + r")(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    # A quote begins a value only after an equals sign.
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|$)|<[!?][^>]*(?:>|$)",
    re.IGNORECASE | re.DOTALL,
)
#: A form with one of these inside wraps a whole page and asks for nothing itself.
PAGE_PART = re.compile(r"<(?:article|main|nav|header|footer)[\s>]", re.IGNORECASE)
#: Words that say nothing about what an element holds.
PLAIN_NAMES = set(
    "a and area bar block body box button buttons container content group icon icons inner item items li link links list "
    "module outer panel post posts row section text title top bottom left right this us wrap wrapper".split()
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Element:
    """An open container: its token, and whether it is left out or in an article."""

    tag: str
    token: int
    out: bool
    article: bool


def wraps_page(page: str, begin: int) -> bool:
    """Whether the form that opens before ``begin`` holds parts of a page's structure."""
    end = re.compile("</form", re.IGNORECASE).search(page, begin)
    return PAGE_PART.search(page, begin, end.start() if end else len(page)) is not None


def marks_left_out(names: str, in_article: bool) -> bool:
    """Whether class, id or role say that an element is not the article.

    One such word is enough outside an article.  Inside, all words of a name must be such or
    plain ones: ``social-links`` is left out, ``social-history`` is part of the text.
    """
    for name in names.split():
        words = {word for word in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()) if word}
        if words & LEFT_OUT_NAMES and (not in_article or words <= LEFT_OUT_NAMES | PLAIN_NAMES):
            return True
    return False


def page_blocks(page: str) -> Iterator[tuple[Element, str | None]]:
    """Blocks of a page in order, each with the container it stands in.

    A container is also reported when it opens, with None.  Unclosed and stray tags
    are tolerated.
    """
    top = Element("", 0, False, False)
    open_elements, pieces, at = [top], [], 0

    def block() -> Iterator[tuple[Element, str]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield open_elements[-1], text

    for found in TOKEN.finditer(page):
        pieces.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag and not found["raw"] or tag in INLINE:
            continue
        yield from block()
        if tag not in CONTAINERS:
            continue
        if found["close"]:
            place = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag), None)
            if place is not None:
                del open_elements[place:]
            continue
        parent = open_elements[-1]
        names = " ".join(sorted("".join(name) for name in NAMED.findall(found["attributes"])))
        article = parent.article or tag in ("article", "main") or "main" in names.lower().split()
        # An article inside another is a comment or a teaser, so its name counts.
        named = tag not in NEVER_LEFT_OUT or tag == "article" and any(e.tag == "article" for e in open_elements)
        left_out = tag in LEFT_OUT and not (tag == "form" and wraps_page(page, at))
        named = named and (tag != "form" or left_out)
        # Numbers in names, and all names of an article, tell pages apart, not places.
        place = "" if tag in NEVER_LEFT_OUT else re.sub(r"\d+", "", names)
        element = Element(
            tag,
            xxhash.xxh64_intdigest(f"{parent.token} {tag} {place}") >> 1,
            parent.out or left_out or named and marks_left_out(names, parent.article),
            article,
        )
        open_elements.append(element)
        yield element, None
    pieces.append(page[at:])
    yield from block()


def text_token(element: Element, text: str) -> int:
    """The token of a block of text at its place."""
    return xxhash.xxh64_intdigest(f"{element.token} {text}") >> 1


def main_text(page: str, has_article: bool, fixed: set[int]) -> str:
    """The text of a page's slots, or of those in its article; elements in ``fixed`` have none."""
    blocks = [(element, text) for element, text in page_blocks(page) if text is not None and not element.out]
    inside = [(element, text) for element, text in blocks if element.article] if has_article else []
    return " ".join(text for element, text in inside or blocks if element.token not in fixed)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each place stands on a page, without a text, and each text at it.

    ``content`` tells pages apart by their texts, so that copies count as one page.
    """
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host"), pc.fill_null(batch.column("html"), "")):
            content = xxhash.xxh64()
            found: Counter[tuple[int, int | None]] = Counter([(PAGE, None)])
            for element, text in page_blocks(page.as_py()):
                if element.out:
                    continue
                if text is None:
                    found[element.token, None] += 1
                    continue
                token = text_token(element, text)
                content.update(token.to_bytes(8, "little"))
                found[element.token, token] += 1
                if element.article:
                    found[ARTICLE, None] = 1
            rows += [(host.as_py(), content.intdigest() >> 1, *token, times) for token, times in found.items()]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "content", "place", "text", "times"]
        )


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return pages.withColumn("host", F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The template of each host in ``pages`` (``page_id, url, html``).

    Returns ``host, has_article, fixed``: whether an article is part of the template,
    and the tokens of its elements without a slot.
    """
    tokens = _with_host(pages).select("host", "html").mapInArrow(
        _tokens, "host string, content long, place long, text long, times long"
    ).distinct()
    # A hash stands for the occurrence vector, so that no page list is ever gathered.
    vectors = tokens.groupBy("host", "place", "text").agg(
        F.bit_xor(F.xxhash64("content", "times")).alias("vector"), F.count("*").alias("n")
    )
    places = vectors.groupBy("host", "place").agg(
        F.max(F.when(F.col("text").isNull(), F.col("n"))).alias("total"),
        ((F.count("text") > 0) & (F.min("vector") == F.max("vector"))).alias("one_class"),
    )
    total = lambda place: F.coalesce(F.max(F.when(F.col("place") == place, F.col("total"))), F.lit(0))
    fixed = F.when(F.col("one_class") & (F.col("total") >= LEAST_PAGES), F.col("place"))
    return places.groupBy("host").agg(
        (total(ARTICLE) >= ARTICLE_SHARE * total(PAGE)).alias("has_article"), F.collect_list(fixed).alias("fixed")
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(page.as_py(), has_article.as_py() is not False, set(fixed.as_py() or ()))
            for page, has_article, fixed in zip(
                pc.fill_null(batch.column("html"), ""), batch.column("has_article"), batch.column("fixed")
            )
        ]
        lengths = np.array([len(text) for text in texts], dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(lengths)],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id, url, html``).

    Returns ``page_id, url, text, n_chars``.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by one space in page
    order.  A null or empty page has an empty text.  Null and odd URLs share one
    template.  Repeated rows stay; other columns are ignored.
    """
    templates = cut_lineage(deduce_templates(pages))
    hosts = _with_host(pages.select("page_id", "url", "html"))
    if templates.count() <= BROADCAST_HOSTS:
        joined = hosts.join(F.broadcast(templates), "host", "left")
    else:
        # A large host's pages are dealt out, and its template goes to each part.
        part = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS))
        copies = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        joined = hosts.withColumn("part", part.cast("int")).join(copies, ["host", "part"], "left")
    wanted = joined.select("page_id", "url", "html", "has_article", "fixed")
    kinds = dict(pages.dtypes)
    return wanted.mapInArrow(_extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
