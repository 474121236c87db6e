"""Main text of web pages, with the help of site style trees.

The pages of a site share a template.  Merging their element trees shows, for each
element of the template, whether its layout or text differs from page to page.
Branches that look and read the same everywhere carry navigation or notices and
are removed, as are elements whose tag or class says that they are not content.
"""

from __future__ import annotations

import hashlib
import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators.joins import broadcast_if_small

LEAST_IMPORTANCE = 0.2
LEAST_PAGES = 5
LEAST_SHARE = 0.1         # of a site's pages, so that a site has a bounded number of template branches

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var img br wbr".split())
CONTENT = ("article", "main")
BOILERPLATE_TAGS = set("aside button canvas dialog footer form head iframe menu nav noscript object script select "
                       "style svg template textarea title".split())
BOILERPLATE_NAMES = set("ad ads adsense advert adverts advertisement alert banner breadcrumb breadcrumbs comment "
                        "comments complementary consent contentinfo cookie cookies copyright disqus footer login "
                        "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
                        "promo promoted recommended related search share sharing sidebar signup social sponsor "
                        "sponsored subscribe toolbar widget widgets".split())
# words that say where or how such an element stands, not what it is about
LAYOUT_NAMES = set("area bar block bottom box button buttons container content footer global group header inner item items "
                   "left link links list main mobile outer page panel post posts primary right row secondary section side "
                   "site slot sticky text top unit wrap wrapper".split())
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


class Element:
    """An open element: its tag, its place in the style tree and where its contents began."""

    __slots__ = ("tag", "path", "children", "first_text", "boilerplate", "content")

    def __init__(self, tag: str, path: str, first_text: int, boilerplate: bool, content: str):
        self.tag, self.path, self.first_text = tag, path, first_text
        self.boilerplate, self.content, self.children = boilerplate, content, []


def _says_boilerplate(name: str) -> bool:
    """Whether a class, id or role names boilerplate and nothing else: ``ad-box``, but not ``share-price``."""
    words = [w for w in re.split(r"[\W\d_]+", name) if w]
    return any(w in BOILERPLATE_NAMES for w in words) and all(w in BOILERPLATE_NAMES or w in LAYOUT_NAMES for w in words)


def _is_boilerplate(tag: str, attributes: str, inside: str) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and not inside:
        return True
    if not attributes:
        return False
    names = (name for m in _NAMES.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").lower().split())
    return any(map(_says_boilerplate, names)) and tag not in ("html", "body") or bool(_HIDDEN.search(attributes))


def read_page(page: str, closed=None) -> list[tuple[str, list[Element], bool]]:
    """Pieces of text in page order: ``(text, open elements, whether a block ended before it)``.

    ``closed`` is called with each element as it ends and the pieces read so far.
    Unclosed paragraphs, list items and cells end where the next one begins.
    """
    pieces: list[tuple[str, list[Element], bool]] = []
    stack: list[Element] = [Element("", "", 0, False, "")]
    new_block, at = True, 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            if closed:
                closed(element, pieces)

    def add(text: str) -> None:
        nonlocal new_block
        if text:
            pieces.append((html.unescape(text), stack[:], new_block))
            new_block = False

    while tag_match := _TAG.search(page, at):
        add(page[at:tag_match.start()])
        at = tag_match.end()
        if not tag_match[2]:
            continue
        tag, attributes = tag_match[2].lower(), tag_match[3]
        if tag not in INLINE:
            new_block = True
        elif tag == "br":
            pieces.append((" ", stack[:], new_block))
        if tag_match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag not in INLINE:
            # a block ends an open paragraph, and an item or cell the one before it
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    close(i)
                    break
                if stack[i].tag not in INLINE:
                    break
        stack[-1].children.append(tag)
        if tag in VOID:
            continue
        inside = stack[-1].content or (tag if tag in CONTENT else "")
        names = " ".join(sorted(m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes))) if attributes else ""
        stack.append(Element(tag, f"{stack[-1].path}/{tag}.{names}", len(pieces),
                             stack[-1].boilerplate or _is_boilerplate(tag, attributes, stack[-1].content), inside))
        if tag in ("script", "style", "textarea", "title"):
            end = re.compile(rf"</{tag}\b", re.I).search(page, at)
            at = end.start() if end else len(page)
    add(re.sub(r"<[a-zA-Z/!?][^>]*\Z", "", page[at:]))
    close(1)
    return pieces


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def main_text(page: str, template: set[int]) -> str:
    """Blocks of the article, one a line.

    An article or main element bounds the text if the page has one; its text is
    kept whole but for marked boilerplate.  Elsewhere the site's template branches go.
    """
    pieces = [x for x in read_page(page) if not x[1][-1].boilerplate] if page else []
    bounds = next((c for c in CONTENT if any(x[1][-1].content == c and x[0].strip() for x in pieces)), "")
    known: dict[str, bool] = {"": False}
    blocks: list[list[str]] = [[]]
    for text, stack, new_block in pieces:
        if bounds:
            if stack[-1].content != bounds:
                continue
        elif template:
            for element in stack[1:]:
                if element.path not in known:
                    known[element.path] = _hash(element.path) in template
            if any(known[e.path] for e in stack[1:]):
                continue
        if new_block:
            blocks.append([])
        blocks[-1].append(text)
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def style_nodes(pages: DataFrame) -> DataFrame:
    """One row for each page and element of its style tree: ``host``, ``node``, ``layout``, ``content``.

    Elements with the same tags and classes from the root down are one node; layout
    and content are hashes of its child tags and its text.
    """
    @F.arrow_udf("array<struct<node: long, layout: long, content: long>>")
    def nodes(column: pa.Array) -> pa.Array:
        hashes: dict[str, int] = {}
        out = []
        for page in column.to_pylist():
            found: dict[str, tuple[list, list]] = {}

            def closed(element: Element, pieces: list) -> None:
                if element.tag not in INLINE:
                    layout, content = found.setdefault(element.path, ([], []))
                    layout.append(" ".join(element.children))
                    content.append("".join(p[0] for p in pieces[element.first_text:]))

            read_page(page or "", closed)
            for path in found:
                if path not in hashes:
                    hashes[path] = _hash(path)
            out.append([{"node": hashes[path], "layout": _hash("|".join(x)), "content": _hash("|".join(y))}
                        for path, (x, y) in found.items()])
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("node", "layout", "content")]))
        return pa.array(out, kind)

    return pages.where("host IS NOT NULL").select("host", F.inline(nodes("html")))


def site_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the nodes whose layout and content hardly differ between its pages.

    A node's importance is the entropy of its variants over the site's pages, from 0
    (all alike) to 1 (all different), for layout or content, whichever is higher.
    """
    nodes = style_nodes(pages)
    variants = (nodes.select("host", "node", F.explode(F.array(
        F.struct(F.lit("layout").alias("of"), F.col("layout").alias("variant")),
        F.struct(F.lit("content").alias("of"), F.col("content").alias("variant")))).alias("v"))
        .groupBy("host", "node", "v.of", "v.variant").agg(F.count("*").alias("n")))
    entropy = (variants.groupBy("host", "node", "of")
               .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
               .withColumn("entropy", 1 - F.col("s") / (F.col("pages") * F.log("pages"))))
    importance = (entropy.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "node")
                  .agg(F.max("entropy").alias("importance"), F.max("pages").alias("pages")))
    sizes = pages.groupBy("host").agg(F.count("*").alias("site_pages"))
    return (importance.where(F.col("importance") < LEAST_IMPORTANCE).join(sizes, "host")
            .where(F.col("pages") >= LEAST_SHARE * F.col("site_pages"))
            .groupBy("host").agg(F.collect_set("node").alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``; empty for a null, empty or contentless page."""
    @F.arrow_udf("string")
    def extract(documents: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(d or "", set(t or ()))
                         for d, t in zip(documents.to_pylist(), templates.to_pylist())], pa.string())

    hosted = pages.withColumn("host", F.lower(F.try_parse_url("url", F.lit("HOST"))))
    # a large site's pages stay where they are while the templates are small enough to send
    return (hosted.join(broadcast_if_small(site_templates(hosted)), "host", "left")
            .withColumn("text", extract("html", "template")).drop("host", "template"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return (extract_main_text(pages).select("page_id", "url", "text")
            .withColumn("n_chars", F.length("text").cast("long")))
