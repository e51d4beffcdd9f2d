"""Main text of web pages, by removing what a site repeats.

Every element of a page is hashed with all it holds. A subtree whose hash stands in a
number of a host's pages belongs to the site's template and not to the article.
What differs from page to page and is still no article (menus, adverts, forms, reader
comments) is known by its tag or by the words of its class, id and role.

Copies of a page repeat its article as well, so pages with the same text count as one.
Hashes are counted per host in Spark. Each page is parsed once; only those that hold a
part of a template are read again, with the hashes of the parts to leave out.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.frames import join_few, pin, split_by_keys, store
from kontor.sources.tables import read_table

#: A subtree is a template's if it stands in this many different pages of a host. Within article and main elements,
#: where stock paragraphs recur, it must stand in this share of them too.
SHARE = 0.5
PAGES = 10

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
#: Elements that hold the article. They are never part of a template.
WHOLE = frozenset("html body main article".split())
#: Elements that never hold article text.
ASIDE = frozenset("""head title nav footer aside form script style noscript template iframe svg canvas
    audio video map button select textarea input dialog menu""".split())
#: Whole names of a class, id or role that mark a part beside the article. What a name says of its element counts, not
#: a single word: "has-sidebar" is no sidebar, and "page-header" may hold the title.
_BESIDE = re.compile(
    r"(?:(?:site|main|top|bottom|left|right|primary|secondary|global|mobile|sticky|js|wp|google|gpt|dfp|inline)-)*"
    r"(?:ads?|adbox|adsbygoogle|adverts?|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|nav|navbar|"
    r"navigation|menu|breadcrumbs?|pagination|pager|sidebar|aside|complementary|widgets?|header|masthead|topbar|contentinfo|"
    r"footer|notices?|cookies?|consent|gdpr|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|search|share|"
    r"sharing|social|related|recommended|disqus|skip|copyright)"
    r"(?:-(?:nav|menu|bar|box|slot|unit|list|links?|buttons?|icons?|form|banner|notice|consent|popup|widgets?|area|top|bottom|"
    r"left|right|container|wrapper|block|inner|label|posts?|articles?))*")
#: Roles that say the same as the tags above.
_ROLES = frozenset("navigation complementary contentinfo search form dialog alertdialog menu".split())
#: Whole names that mark reader comments, and adverts, forms, notices and share buttons, within an article. Single
#: words do not: "related-work" and "entry-header" belong to the text.
_COMMENTS = re.compile(r"(?:(?:post|entry|article|user|reader|fb|wp|block)-)*(?:comments?|commentlist|disqus|respond)"
                       r"(?:-(?:list|area|section|thread|form|box|body|wrapper|container|respond|content|author|meta|reply))*")
_INSERTED = re.compile(r"(?:(?:google|gpt|dfp|js|inline|article|post|entry|top|bottom)-)*(?:ads?|adbox|adsbygoogle|adverts?|"
                       r"advertisement|sponsored|promo)(?:-(?:box|slot|unit|banner|container|wrapper|block|label|content))*"
                       r"|(?:newsletter|subscribe|signup)(?:-(?:form|box|signup|banner|container|wrapper|block))*"
                       r"|(?:cookies?|gdpr)-(?:notice|consent|banner|bar|popup)"
                       r"|(?:(?:social|post|entry|article)-)*(?:share|sharing)(?:-(?:buttons?|bar|links?|box|icons?))*")
#: Articles in these are teasers or no text at all.
_NEVER_WRAP = ASIDE - {"form", "dialog"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A start tag of one of these ends an open paragraph.
_ENDS_PARAGRAPH = BLOCKS - {"html", "body", "caption", "tbody", "td", "tfoot", "th", "thead", "tr", "legend", "summary"}
#: A start tag ends an open element of its own kind, up to the container on the right.
_SIBLINGS = {"li": ("li", {"ul", "ol", "menu"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}),
             "option": ("option", {"select"}), "tr": ("tr", {"table"}), "td": ("td th", {"tr", "table"}),
             "th": ("td th", {"tr", "table"})}


class Element:
    """An element with its children, which are elements and texts in page order."""

    __slots__ = ("tag", "beside", "inside", "children", "digest", "wraps")

    @property
    def mark(self) -> bytes:
        """The hash, with a byte more within an article or main element, where text may recur."""
        return self.digest + b"+" if self.inside else self.digest

    def __init__(self, tag: str, beside: bool = False, inside: bool = False):
        self.tag, self.beside, self.inside, self.children, self.digest = tag, beside, inside, [], b""
        #: Whether an article or main element stands in this one.
        self.wraps = False


def _is_beside(tag: str, given: dict[str, str], inside: bool) -> bool:
    """Whether an element is no part of the text; ``inside`` says that it stands in an article or main element."""
    if tag in ASIDE or tag == "header" and not inside or "hidden" in given:
        return True
    if not given or tag in ("html", "body", "main"):
        return False
    names = [re.sub(r"[^a-z]+", "-", n).strip("-") for n in f"{given.get('class', '')} {given.get('role', '')}".lower().split()]
    anchor = re.sub(r"[^a-z]+", "-", given.get("id", "").lower()).strip("-")
    # headings and sections carry ids made from their titles
    if tag not in _HEADINGS and (tag != "section" and "section" not in names or _COMMENTS.fullmatch(anchor)):
        names.append(anchor)
    if tag == "article":
        return any({"comment", "comments"} & set(n.split("-")) for n in names)
    if not inside:
        return any(_BESIDE.fullmatch(n) or _COMMENTS.fullmatch(n) for n in names)
    return given.get("role", "").lower() in _ROLES or any(
        _INSERTED.fullmatch(n) or tag in BLOCKS and _COMMENTS.fullmatch(n) for n in names)


class _Tree(HTMLParser):
    """Builds the element tree; every element is hashed when it ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in _ENDS_PARAGRAPH:
            self._end({"p"}, {"button", "table", "td", "th"})
        if tag in _SIBLINGS:
            kinds, within = _SIBLINGS[tag]
            self._end(set(kinds.split()), within)
        given = {k: v or "" for k, v in attrs}
        inside = self.open[-1].inside or self.open[-1].tag in ("article", "main")
        element = Element(tag, _is_beside(tag, given, inside), inside)
        self.open[-1].children.append(element)
        if tag in VOID:
            element.digest = tag.encode()
        else:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end({tag}, set())

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def _end(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags`` and all in it, unless it lies beyond ``within``."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self._close_to(depth)
                return
            if self.open[depth].tag in within:
                return

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            if element.wraps and not element.inside and element.tag not in _NEVER_WRAP:
                # a form or a "modal" around the whole page
                element.beside = False
            self.open[-1].wraps |= not element.beside and (element.wraps or element.tag in ("article", "main"))
            content = b"".join(c.digest if isinstance(c, Element) else c.encode("utf-8", "surrogatepass")
                               for c in element.children)
            element.digest = xxhash.xxh3_128_digest(element.tag.encode() + b"\0" + content)


def parse(html: str | None) -> Element:
    """The element tree of a page; null is an empty page. Broken markup is closed as browsers do."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree._close_to(1)
    return tree.root


def _walk(root: Element, skip) -> list[Element | str | None]:
    """Elements and texts in page order, without the elements that ``skip`` names; None ends a block."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, Element):
            if skip(node):
                continue
            found.append(node)
            if node.tag in BLOCKS:
                waiting.append(None)
            waiting.extend(reversed(node.children))
        else:
            found.append(node)
    return found


def subtrees(root: Element) -> set[bytes]:
    """Hashes of a page's elements that hold text and may belong to a template."""
    return {n.mark for n in _walk(root, lambda n: n.beside)
            if isinstance(n, Element) and len(n.digest) == 16 and any(n.children) and n.tag not in WHOLE}


def main_text(html: str | None, template: frozenset[bytes]) -> str:
    """The article's text: one line per block, white space within it made one space."""
    return _article(parse(html), template)


def _article(root: Element, template: frozenset[bytes]) -> str:
    skip = lambda n: n.beside or template and n.mark in template and n.tag not in WHOLE
    if text := _text(main := _outermost(root, ("main",), skip), skip):
        root = main
    else:
        text = _text(root, skip)
    articles = _outermost(root, ("article",), skip)
    if 2 * len(_text(articles, skip)) <= len(text):
        return text
    if not _outermost(articles, ("h1",), skip).children:
        # the title stands above the article
        parts = _outermost(root, ("article", "h1"), skip).children
        above = next(i for i, p in enumerate(parts) if p.tag == "article")
        articles.children = parts[:above] + articles.children
    return _text(articles, skip)


def _outermost(root: Element, tags: tuple[str, ...], skip) -> Element:
    """An element that holds those with one of the tags, without the ones that lie in another."""
    found, waiting = Element(""), [root]
    while waiting:
        node = waiting.pop()
        if not isinstance(node, Element) or skip(node):
            continue
        if node.tag in tags:
            found.children.append(node)
        else:
            waiting.extend(reversed(node.children))
    return found


def _text(root: Element, skip) -> str:
    lines, line = [], []
    for node in [*_walk(root, skip), None]:
        if isinstance(node, str):
            line.append(node)
        elif node is None or node.tag in BLOCKS:
            lines.append(" ".join("".join(line).split()))
            line = []
        elif node.tag == "br":
            line.append(" ")
    return "\n".join(filter(None, lines))


def host(url: str) -> Column:
    """The host of a url in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def _parsed(batches):
    for batch in batches:
        *kept, pages = batch.columns
        texts, contents, found = [], [], []
        for html in pages.to_pylist():
            root = parse(html)
            texts.append(_article(root, frozenset()))
            contents.append(xxhash.xxh3_128_digest(texts[-1].encode("utf-8", "surrogatepass")))
            found.append(list(subtrees(root)))
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(texts, pa.string()), pa.array(contents, pa.binary()), pa.array(found, pa.list_(pa.binary()))],
            names=[*batch.schema.names[:-1], "_text", "_content", "_subtrees"])


def _without_template(batches):
    for batch in batches:
        *kept, pages, templates = batch.columns
        texts = [main_text(h, frozenset(t or ())) for h, t in zip(pages.to_pylist(), templates.to_pylist())]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())],
                                         names=[*batch.schema.names[:-2], "_text"])


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add the main text to every page.

    Returns one row per input row: ``id_col``, ``url_col``, ``text`` (empty if the page
    has none or its html is null) and ``n_chars``. Pages without a host count as one
    host. Pages of a host with the same text count as one page of its template. Other
    columns are not read; an empty table gives an empty result.
    """
    hosted = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), host(url_col).alias("_host"),
                          F.xxhash64(host(url_col), html_col).alias("_page"), F.col(html_col).alias("_html"))
    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in (id_col, url_col))
    row = f"_id {id_type}, _url {url_type}"
    parsed = store(hosted.mapInArrow(_parsed, f"{row}, _host string, _page long, _text string, _content binary, "
                                              "_subtrees array<binary>"), "pages")
    sizes = parsed.select("_host", "_content").distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    parts = parsed.select("_host", "_page", "_content", F.explode("_subtrees").alias("_subtree")).withColumn(
        "_part", F.xxhash64("_host", "_subtree")).withColumn("_inside", F.length("_subtree") > 16)
    counts = (parts.select("_host", "_part", "_inside", "_content").distinct().groupBy("_host", "_part", "_inside")
              .agg(F.count(F.lit(1)).alias("_times")).filter(F.col("_times") >= PAGES))
    template = pin(counts.join(sizes, "_host").filter(~F.col("_inside") | (F.col("_times") >= SHARE * F.col("_pages"))).select("_part"))
    touched = pin(join_few(parts.select("_page", "_part", "_subtree"), template, "_part", "_page")
                  .groupBy("_page").agg(F.collect_set("_subtree").alias("_template")))
    again, _ = split_by_keys(hosted, touched, "_page")
    _, done = split_by_keys(parsed, touched, "_page")
    cleaned = (again.join(touched, "_page", "left").select("_id", "_url", "_html", "_template")
               .mapInArrow(_without_template, f"{row}, _text string"))
    return done.select("_id", "_url", "_text").union(cleaned).select(
        F.col("_id").alias(id_col), F.col("_url").alias(url_col), F.col("_text").alias("text"),
        F.length("_text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its article text."""
    return extract(read_table(spark, data_dir, "pages"))
