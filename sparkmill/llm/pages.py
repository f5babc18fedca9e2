"""Main text of web pages: each host's template is deduced from its pages, and the article's slot is read.

Tokens of a page are its elements, each named by its path of tags and classes from the top. Tokens that occur
equally often on each page of a host form an equivalence class; a class that occurs once on every page is part
of the host's template, and classes nest as their paths do. The article is the slot of the template that holds
the text of its pages outside menus, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch, read_rows

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*>|<[/a-zA-Z!?][^>]*\Z""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACES = re.compile(r"\s+")

RAW = {"script", "style", "template", "noscript", "iframe", "svg", "title", "textarea", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Elements that never hold the article, and words in class, id or role that say the same.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"} | RAW
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promoted", "related", "reply",
               "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
               "widget"}
#: Of these, the words for what readers wrote, which can be longer than the article.
REPLY_WORDS = {"comment", "comments", "disqus", "reply", "replies"}
#: Words for parts of an article: a header named so is a heading of its text.
PART_WORDS = {"article", "chapter", "content", "entry", "post", "section", "story"}
#: Elements that such words never set aside: there they tell what the page has or is about.
FRAME = {"html", "body", "main", "article"}
TOP = "/"
LEAST_PAGES = 3


class Element:
    """A block of a page: its path, whether its tag or its names set it aside, and the text under it."""

    def __init__(self, parent: Element | None, tag: str, names: list[str]):
        name = ".".join([tag, *sorted(x for x in names if x and not any(c.isdigit() for c in x))])
        self.parent, self.path = parent, f"{parent.path}{name}/" if parent else TOP
        self.inside = parent is not None and (parent.inside or tag in ("article", "main"))
        self.beside = parent is not None and (parent.beside or tag in ASIDE and not (tag == "header" and self.inside))
        heading = self.inside or not PART_WORDS.isdisjoint(names)
        self.named = tag not in FRAME and not (ASIDE_WORDS - {"header"} if heading else ASIDE_WORDS).isdisjoint(names)
        self.reply = not REPLY_WORDS.isdisjoint(names)
        self.size, self.headed = 0, False

    def settle(self, total: int) -> None:
        """Set aside what is named so, unless most of the page's text stands in it: then it is a wrapper. One named
        for replies is a wrapper only if it holds the headline too, or all text."""
        wrapper = 2 * self.size > total and (not self.reply or self.headed or self.size == total)
        self.beside |= self.parent is not None and (self.parent.beside or self.named and not wrapper)


def parse(page: str, top: Element) -> Iterator[tuple[Element, str, bool]]:
    """Runs of text of a page: the block they stand in, the text with character references decoded, and whether
    a new block begins with it. Elements come without text."""
    stack: list[tuple[str, Element]] = []
    at, fresh = 0, True
    while True:
        match = MARKUP.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text:
            yield stack[-1][1] if stack else top, html.unescape(text), fresh
            fresh = False
        if not match:
            return
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        fresh |= tag not in INLINE
        if match[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag == "br" and stack:
            yield stack[-1][1], " ", False
        if tag in VOID or match[3].endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag == "li" or stack[depth][0] == "p":
                    del stack[depth:]
                    break
                if stack[depth][0] not in INLINE:
                    break
            names = [x for m in NAMES.finditer(match[3]) for x in re.split(r"[\s_-]+", (m[2] or m[3] or m[4] or "").lower())]
            element = Element(stack[-1][1] if stack else top, tag, names)
            stack.append((tag, element))
            yield element, "", True
            above = element if tag in ("h1", "main") else None
            while above and not above.headed:
                above.headed, above = True, above.parent
        else:
            stack.append((tag, stack[-1][1] if stack else top))


def walk(page: str) -> Iterator[tuple[str, bool, str, bool]]:
    """``parse``, with each block's path and whether it lies beside the article."""
    top = Element(None, "", [])
    found = list(parse(page, top))
    for element, text, _ in found:
        if text and not element.beside:
            size = len(text) - sum(map(text.count, " \n\t\r"))
            while element and size:
                element.size += size
                element = element.parent
    for element, text, fresh in found:
        if not text:
            element.settle(top.size)
        yield element.path, element.beside, text, fresh


def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(page_id, host, html) -> a row per element path: its count, a hash of page and count, and the text under it."""
    schema = pa.schema([("host", pa.string()), ("path", pa.string()), ("count", pa.int64()), ("code", pa.int64()),
                        ("text", pa.int64())])
    for batch in batches:
        rows = []
        for number, host, page in zip(*(batch[c].to_pylist() for c in ("page_id", "host", "html")), strict=True):
            counts, sizes = Counter({TOP: 1}), Counter()
            for path, beside, text, _ in walk(page or ""):
                if beside:
                    continue
                if text:
                    size = len(text) - text.count(" ")
                    while path:
                        sizes[path] += size
                        path = path[:path.rfind("/", 0, -1) + 1] if path != TOP else ""
                else:
                    counts[path] += 1
            rows += [(host, p, n, xxhash.xxh64_intdigest(f"{number} {n}") >> 24, sizes[p]) for p, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, schema, strict=True)],
                                         schema=schema)


def templates(pages: DataFrame) -> DataFrame:
    """host -> ``slot``, the path in its template under which its articles stand.

    Counts per page are summed as hashes, so equal sums mean equal occurrences on every page. The class of the
    top (once on each page) is the template's frame; of its paths, the slot is the deepest ``article`` or ``main``
    with over half of the host's text, or else the deepest that holds all of it, so that titles and leads beside
    the longest block stay. Hosts with a single page follow the same rule.
    """
    found = pages.mapInArrow(tokens, "host string, path string, count long, code long, text long").groupBy("host", "path").agg(
        F.sum("code").alias("class"), F.sum("text").alias("text"))
    depth = F.size(F.split("path", "/"))
    named = F.col("path").rlike(r"/(article|main)[^/]*/$") | F.col("path").rlike(r"\.(article|main)(\.[^/]*)?/$")
    rows = found.groupBy("host", "class").agg(F.collect_list(F.struct(
        depth.alias("depth"), "path", "text", named.alias("named"))).alias("paths"), F.max(F.col("path") == TOP).alias("frame"))
    top = F.array_max(F.transform("paths", lambda x: x["text"]))
    best = F.array_max(F.transform(F.filter(
        "paths", lambda x: (x["text"] == top) | x["named"] & (2 * x["text"] > top)), lambda x: F.struct(
        x["named"].alias("named"), x["depth"].alias("depth"), x["path"].alias("path"))))
    return rows.where("frame").select("host", F.coalesce(best["path"], F.lit(TOP)).alias("slot"))


def page_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, html) -> a row per page and text block: a hash of the page, of the block, and the block's length."""
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            code = xxhash.xxh64_intdigest(page or "") >> 1
            rows += [(host, code, block_code(b), len(b)) for b in {*article(page or "", TOP)}]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (
            pa.string(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["host", "page", "block", "size"])


def block_code(block: str) -> int:
    return xxhash.xxh64_intdigest(block) >> 1


def fixed_blocks(pages: DataFrame) -> DataFrame:
    """host -> the text blocks that stand on every one of its pages, and so belong to its template.

    Pages with the same html count once, and a host needs LEAST_PAGES different ones. Where such blocks are most of
    the text, the pages are versions of one article, and none is returned. No list is longer than a page.
    """
    blocks = pages.select("host", "html").mapInArrow(page_blocks, "host string, page long, block long, size long").distinct()
    hosts = blocks.groupBy("host").agg(F.count_distinct("page").alias("pages"), F.sum("size").alias("text"))
    found = blocks.groupBy("host", "block").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    fixed = found.join(hosts, "host").where((F.col("pages") >= LEAST_PAGES) & (F.col("n") == F.col("pages")))
    return fixed.groupBy("host").agg(F.collect_list("block").alias("fixed"), F.sum("size").alias("same"), F.first("text").alias("text")).where(
        "2 * same < text").select("host", "fixed")


def article(page: str, slot: str) -> list[str]:
    """The blocks of a page under ``slot``, each trimmed and with single spaces."""
    blocks: list[list[str]] = []
    for path, beside, text, fresh in walk(page):
        if text and not beside and path.startswith(slot):
            if fresh or not blocks:
                blocks.append([])
            blocks[-1].append(text)
        elif blocks and blocks[-1] and (beside or not path.startswith(slot) or fresh):
            blocks.append([])
    return [x for x in (SPACES.sub(" ", "".join(b)).strip() for b in blocks) if x]


def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, slot, fixed in zip(*(batch[c].to_pylist() for c in ("html", "slot", "fixed")), strict=True):
            page, fixed = page or "", set(fixed or [])
            found = article(page, slot or TOP) or article(page, TOP)
            texts.append("\n".join(b for b in found if not fixed or block_code(b) not in fixed))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page (page_id, url, html) as ``text``, from the whole html.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, comments and markup go, and what
    stands outside the ``article`` or ``main`` of a host that has one, and text that is the same on every page of a
    host (``fixed_blocks``); nothing else is dropped. Null html gives an empty text. A page that lacks its host's slot gives all its text outside
    those parts. Pages without a url form one host; rows that repeat a page are read each.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    slots = Scratch(pages.sparkSession, "pages").write("templates", templates(rows).join(fixed_blocks(rows), "host", "left"))
    return rows.join(slots, "host", "left").select("page_id", "url", "html", "slot", "fixed").mapInArrow(
        fill, "page_id long, url string, text string")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    return main_text(read_rows(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
