"""Extract the main text of web pages by what the pages of a host agree on.

A page votes for the path of its smallest container (body, div, article and so on)
that holds all of its text besides menus, notices and the like. Paths are written
as tags with their classes, digits left out, so that `div.post-17` and
`div.post-18` count as the same. A body that only divides the page into parts
stands back for the part with most text. Spark adds up the votes of a host; then
every page is read again at the host's winning path, together with neighbouring parts
that hold whole sentences. A page without that path, or with more text around it,
keeps its own container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "object",
       "annotation", "annotation-xml"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "td", "th", "center", "figure", "details"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "thead", "tbody", "caption",
                       "blockquote", "pre", "hr", "address", "figcaption", "summary", "fieldset", "head", "header", "footer", "nav", "aside", "form"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Open elements that a start tag ends, up to the nearest element that encloses such items.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
SENTENCE_ENDS = tuple(".!?\u2026\u3002\uff01\uff1f")
CLOSING_MARKS = "\"')]\u00bb\u201d\u2019\u300d"
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold the article's own text.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
#: Class and id words of menus, notices, adverts, reader comments and the like.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|popup|modal|overlay"
    r"|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|widget|footer|comments?|disqus|replies|respond"
    r"|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|toolbar|skip)(?:$|[\s_-])", re.I)
#: The same for headers, which inside an article hold its title.
HEADER_NAMES = re.compile(r"(?:^|\s|(?<!entry)(?<!post)(?<!article)(?<!story)(?<!content)[_-])(?:masthead|header)(?:$|[\s_-])", re.I)


#: Tasks that the pages of one host are spread over.
SHARES = 16


@dataclass
class Page:
    """The containers of a page (path, parent and length of the text directly inside) and its blocks of text."""

    paths: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    sentences: set[int] = field(default_factory=set)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def best(self) -> str:
        """The path of the smallest containers with all text; an article is never narrowed."""
        own, whole, inner = Counter(), Counter(), {}
        inside = list(self.lengths)
        for i in range(len(self.paths) - 1, 0, -1):
            inside[self.parents[i]] += inside[i]
        for i, path in enumerate(self.paths):
            own[path] += self.lengths[i]
            whole[path] += inside[i]
            if i:
                inner.setdefault(self.paths[self.parents[i]], {})[path] = None
        at = ""
        while not own[at] and at in inner and whole[at]:
            largest = max(inner[at], key=whole.__getitem__)
            name = at.rpartition(">")[2].partition(".")[0]
            if name == "article" or name not in ("", "html", "body") and whole[largest] < whole[at]:
                break
            at = largest
        return at

    def text(self, path: str) -> str:
        """The blocks inside containers at a path, in page order.

        Containers beside them count too if they hold sentences, unless the path leads to an article.
        """
        chosen = {i for i, own in enumerate(self.paths) if own == path}
        if path.rpartition(">")[2].partition(".")[0] not in ("article", "main"):
            around = {self.parents[i] for i in chosen} - {-1}
            for i in self.sentences:
                while i > 0 and self.parents[i] not in around:
                    i = self.parents[i]
                chosen |= {i} - {0, -1}
        inside = []
        for i, parent in enumerate(self.parents):
            inside.append(i in chosen or parent >= 0 and inside[parent])
        return "\n\n".join(text for at, text in self.blocks if inside[at])


def _attributes(raw: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(raw)} if raw else {}


def _aside(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element and all in it are no part of the article. Names of headings tell about their section, not about them."""
    if tag in ASIDE_TAGS or tag == "header" and not in_article or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if attributes.get("role", "").lower() in ASIDE_ROLES:
        return True
    if not attributes or tag in HEADINGS or tag in ("html", "body", "article", "main", "header"):
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return bool(ASIDE_NAMES.search(names)) or not in_article and bool(HEADER_NAMES.search(names))


def read_page(source: str) -> Page:
    """Read a page in one pass. Elements left open end with their parent, as browsers have it."""
    page, stack = Page(), [("", 0, False)]
    pieces: list[str] = []
    linked, in_link, heading, end = 0, False, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            at = stack[-1][1]
            page.blocks.append((at, text))
            # a block that is mostly links is a menu, unless it is a title
            if heading or 2 * linked < len(text):
                page.lengths[at] += len(text)
                if text.rstrip(CLOSING_MARKS).endswith(SENTENCE_ENDS):
                    page.sentences.add(at)
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1][2]:
            text = html.unescape(raw) if "&" in raw else raw
            pieces.append(text)
            linked += len(text) * in_link

    while match := TAG.search(source, end):
        add(source[end:match.start()])
        end, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
            heading = tag in HEADINGS and not match[1]
        elif tag == "br":
            pieces.append(" ")
        if match[1]:
            in_link = in_link and tag != "a"
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                flush()
                del stack[depth:]
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(source, end)
            end = close.end() if close else len(source)
            continue
        in_link = in_link or tag == "a"
        if tag in VOID:
            continue
        if tag in BLOCKS:
            ended, around = ENDED_BY.get(tag, ((), ()))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ended or stack[i][0] == "p":
                    del stack[i:]
                elif stack[i][0] in around or stack[i][0] in BLOCKS and not ended:
                    break
        _, parent, skipped = stack[-1]
        attributes = _attributes(match[3])
        aside = skipped or _aside(tag, attributes, any(s[0] == "article" for s in stack))
        if aside and not skipped:
            flush()
        if tag in CONTAINERS and not aside:
            name = re.sub(r"\d+", "", ".".join([tag, *sorted(attributes.get("class", "").lower().split())]))
            page.paths.append(f"{page.paths[parent]}>{name}")
            page.parents.append(parent)
            page.lengths.append(0)
            parent = len(page.paths) - 1
        if aside or tag in BLOCKS:
            stack.append((tag, parent, aside))
    add(source[end:])
    flush()
    return page


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [read_page(source or "").best() for source in batch["html"].to_pylist()]
        yield pa.record_batch([batch["host"], pa.array(paths, type=pa.string())], names=["host", "path"])


def _texts(source: pa.Array, path: pa.Array) -> pa.Array:
    out = []
    for raw, winner in zip(source.to_pylist(), path.to_pylist()):
        page = read_page(raw or "")
        own, winner = page.best(), winner or ""
        out.append(page.text(own) if winner.startswith(f"{own}>") else page.text(winner) or page.text(own))
    return pa.array(out, type=pa.string())


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path) that most pages of a host vote for; ties go to the path that sorts first."""
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string").groupBy("host", "path").count()
    return votes.groupBy("host").agg(F.min(F.struct(-F.col("count"), "path"))["path"].alias("path"))


def extract_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Every row and column of `pages` with `text`, the page's main text; it replaces an input column of that name.

    White space inside a block becomes one space, and blocks are joined by an
    empty line. A null or empty page has an empty text. Pages with no readable
    url count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.drop("text").withColumn("__host", host)
    winners = host_paths(rows.select(F.col("__host").alias("host"), F.col(html_col).alias("html")))
    # a large host's pages are spread over several tasks, each of which gets the path
    winners = winners.select(F.col("host").alias("__host"), F.col("path").alias("__path"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("__share"))
    return (rows.withColumn("__share", F.pmod(F.xxhash64(html_col), F.lit(SHARES)).cast("int")).join(winners, ["__host", "__share"], "left")
            .withColumn("text", F.arrow_udf(_texts, "string")(html_col, "__path")).drop("__host", "__path", "__share"))
