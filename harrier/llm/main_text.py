"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of presentation nodes (tag and
class on the way from the root).  A node whose content is the same on most
pages has low entropy: it is the site's, not the article's, and its branch is
removed from every page.  Markup that says what it is (menus, forms, scripts,
adverts, comments) is removed on any page, also where a host has one page.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.llm.common import read_table, stored

# Comments, elements whose content is no markup, declarations, and tags with quoted attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>", re.I | re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

# Elements that hold nothing and are never closed.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
# Elements that never hold the article, and those that do not unless they are inside it.
SITE_PARTS = frozenset("nav footer aside form button select dialog menu head object".split())
OUTER_PARTS = frozenset(["header"])
# Words in class, id or role that name such parts.
SITE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|footer|sidebar|aside|"
    r"comments?|respond|replies|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|"
    r"login|search|share|sharing|social|related|recommended|widget|toolbar|pagination|pager|contentinfo|"
    r"complementary|navigation)(?:$|[\s_-])", re.I)
OUTER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead|topbar)(?:$|[\s_-])", re.I)
ARTICLE = frozenset(["article", "main"])
# Elements that names say nothing about: a page or article "with sidebar" is no sidebar.
WHOLE = frozenset(["html", "body", *ARTICLE])
# A named element with this share of all text is the page's frame, whatever its name.
FRAME_SHARE = 0.8

MIN_PAGES = 5
MIN_IMPORTANCE = 0.3


def text_blocks(page: str | None) -> list[tuple[str, str]]:
    """(node, text) of the page's blocks that may be article text, in page order.

    ``node`` is the path of tags and classes from the root.  References are
    decoded and white space inside a block becomes one space.  If the page
    marks an article, only blocks inside it count.
    """
    blocks: list[tuple[str, str, bool, tuple[int, ...]]] = []
    held: list[str] = []
    # Open elements: tag, path, in a removed part, in the article, and the named parts and forms around it.
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    n_parts = 0

    def end_block() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                blocks.append((stack[-1][1], text, *stack[-1][3:]))
            held.clear()

    at, page = 0, page or ""
    for m in MARKUP.finditer(page):
        if m.start() > at and not stack[-1][2]:
            held.append(page[at:m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in INLINE and tag != "span":
            if tag == "br":
                held.append(" ")
            continue
        if m["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if tag == "span" and any(element[0] != "span" for element in stack[depth:]):
                continue  # it belongs to no open span of this block
            if depth:
                if tag not in INLINE:
                    end_block()
                del stack[depth:]
            continue
        if tag not in INLINE:
            end_block()
        if tag in VOID:
            continue
        if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and stack[-1][0] == tag:
            stack.pop()  # these end where the next one begins
        _, path, removed, inside, parts = stack[-1]
        attributes = m["attributes"]
        names = " ".join("".join(x) for x in NAMES.findall(attributes)) if attributes else ""
        own = tag in SITE_PARTS and tag != "form" or bool(attributes and HIDDEN.search(attributes)) or (
            not inside and tag in OUTER_PARTS)
        named = tag == "form" or bool(names) and tag not in WHOLE and bool(
            SITE_NAMES.search(names) or not inside and OUTER_NAMES.search(names))
        if named and tag == "span":
            own = True
        elif named:
            n_parts += 1
            parts = (*parts, n_parts)
        path = f"{path}/{tag}.{names}" if names else path if tag == "span" else f"{path}/{tag}"
        if len(path) > 400:  # deep nodes stay apart, and short
            path = xxhash.xxh3_128_hexdigest(path.encode("utf-8", "replace"))
        stack.append((tag, path, removed or own, inside or (tag in ARTICLE and not removed and not own), parts))
    if not stack[-1][2]:
        held.append(page[at:])
    end_block()
    sizes: dict[int, int] = defaultdict(int)
    for _, text, _, parts in blocks:
        for part in parts:
            sizes[part] += len(text)
    frame = FRAME_SHARE * sum(len(text) for _, text, _, _ in blocks)
    kept = [(node, text, inside) for node, text, inside, parts in blocks if all(sizes[part] >= frame for part in parts)]
    marked = any(inside for _, _, inside in kept)
    return [(node, text) for node, text, inside in kept if inside or not marked]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def low_importance_nodes(pages: DataFrame, min_pages: int = MIN_PAGES,
                         min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """(host, nodes): the hashed paths of each host's style tree whose content hardly varies.

    Importance is the entropy of a node's content over the host's pages,
    from 0 (always the same) to 1 (always different).  Equal pages count
    once, or copies of an article would look like a template.  A node needs
    ``min_pages`` pages before its entropy says anything.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                content: dict[str, list[str]] = {}
                blocks = text_blocks(page)
                for node, text in blocks:
                    content.setdefault(node, []).append(text)
                whole = _hash("\n".join(t for _, t in blocks))
                rows += [(host, whole, _hash(n), _hash("\n".join(t))) for n, t in content.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "node", "content"])

    seen = pages.mapInPandas(describe, "host string, page long, node long, content long").distinct()
    kinds = seen.groupBy("host", "node", "content").agg(F.count("*").alias("n"))
    nodes = kinds.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.expr("n * ln(n)")).alias("s"))
    importance = F.expr("(ln(pages) - s / pages) / ln(pages)")
    return nodes.where((F.col("pages") >= min_pages) & (importance < min_importance)).groupBy("host").agg(
        F.collect_set("node").alias("nodes"))


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """Add ``text``, the main text, to every page of ``pages`` (url, html, other columns).

    Blocks are joined by newlines.  Null or empty html gives an empty text;
    pages without a url form a host of their own; repeated rows stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.withColumn("host_", host)
    # Few nodes are left to remove, so the planner sees a small stored table and need not move the pages.
    removed = stored(low_importance_nodes(hosted.select(F.col("host_").alias("host"), "html"), min_pages, min_importance)
                     .select(F.col("host").alias("host_"), F.col("nodes").alias("nodes_")), "style_nodes")

    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pages_, nodes in batches:
            out = []
            for page, low in zip(pages_, nodes):
                low = set() if low is None else set(low)
                out.append("\n".join(t for n, t in text_blocks(page) if not low or _hash(n) not in low))
            yield pd.Series(out, dtype=object)

    extractor = F.pandas_udf(extract, "string")
    return hosted.join(removed, "host_", "left").withColumn("text", extractor("html", "nodes_")).drop("host_", "nodes_")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    texts = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
