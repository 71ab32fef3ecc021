"""Main text of web pages: each host's pages agree on the container of the article, and what surrounds it goes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LEAST_SHARE = 0.2  # of a host's pages must prefer a container for it to win, so at most five win
MOST_TEXT = 0.7  # of an element's text lies in one child where that child is the better container

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output progress q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
ARTICLE = frozenset(["article", "main"])
CONTAINERS = frozenset("body center div section td".split()) | ARTICLE
# Elements that are no part of an article. A header is one outside of articles only: inside it holds the title.
AROUND_TAGS = frozenset("""aside audio button canvas dialog footer form head header iframe map menu nav noscript object script select
style svg template textarea title video""".split())
# Open elements that a start tag ends where their own end tag was left out; every block ends a paragraph.
ENDED_BY = {"li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "td": ("p", "td", "th"), "th": ("p", "td", "th"),
            "tr": ("p", "td", "th", "tr")}
# Words in the classes, ids and roles of what stands around an article, and words beside them that speak of a state.
AROUND_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
contentinfo cookie cookies consent disqus footer masthead menu nav navbar navigation newsletter notice pager pagination popup promo
promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
STATES = frozenset("closed disabled enabled free has is no open with without".split())

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLOCK = "\0"


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """``("", text, "")``, ``("<", tag, attributes)`` and ``("/", tag, "")`` of a page; comments and raw text are left out."""
    at = 0
    while token := TOKEN.search(html, at):
        if token.start() > at:
            yield "", html[at:token.start()], ""
        at = token.end()
        if tag := (token[2] or "").lower():
            yield token[1] or "<", tag, token[3]
            if tag in RAW and not token[1]:
                end = re.compile(f"</{tag}", re.I).search(html, at)
                at = end.start() if end else len(html)
    yield "", html[at:], ""


def stands_around(names: list[tuple[str, str]], attributes: str) -> bool:
    """Whether an element's class, id or role names something around an article, or the element is hidden."""
    for name in " ".join(value for _, value in names).split():
        parts = {part.lower() for part in NAME_PARTS.findall(name)}
        if parts & AROUND_NAMES and not parts & STATES or name.lower() in ("header", "site-header"):
            return True
    return bool(HIDDEN.search(attributes))


class Page:
    """The containers of a page with their text, without menus, adverts and the like.

    A container is a position in the lists ``parents``, ``names`` (tag and classes, with # for digits), ``sizes``
    (characters outside links) and ``spans`` (first and last piece of text). The first one stands for the page.
    """

    def __init__(self, html: str, forms: bool = False):
        self.parents, self.names, self.sizes, self.spans = [-1], ["html"], [0], [[0, 0]]
        self.pieces: list[str] = []
        self.title: int | None = None  # container of the first main heading
        self.open: list[tuple[str, int, bool]] = [("html", 0, False)]  # tag, container, whether outside the article
        self.counts, self.in_link = Counter(), False
        for kind, value, attributes in tokens(html.replace(BLOCK, "")):
            if kind == "<":
                self.start(value, attributes, forms)
            elif kind:
                self.end(value)
            elif not self.open[-1][2]:
                self.pieces.append(unescape(value))
                if not self.in_link:
                    self.sizes[self.open[-1][1]] += len(value.strip())
        while len(self.open) > 1:
            self.close()
        self.spans[0][1] = len(self.pieces)
        self.best_child = [0] * len(self.names)
        for child in range(len(self.names) - 1, 0, -1):
            parent = self.parents[child]
            self.sizes[parent] += self.sizes[child]
            if not self.best_child[parent] or self.sizes[child] >= self.sizes[self.best_child[parent]]:
                self.best_child[parent] = child

    def close(self) -> None:
        tag, container, outside = self.open.pop()
        self.counts[tag] -= 1
        if container != self.open[-1][1]:
            self.spans[container][1] = len(self.pieces)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self.pieces.append(BLOCK)
        if self.counts[tag] > 0:
            while self.open[-1][0] != tag:
                self.close()
            self.close()

    def start(self, tag: str, attributes: str, forms: bool) -> None:
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.pieces.append(" ")
        elif tag not in INLINE:
            self.pieces.append(BLOCK)
            if self.counts["head"] > 0 and tag not in IN_HEAD:
                self.end("head")
            ended = ENDED_BY.get(tag, ("p",))
            while self.open[-1][0] in ended:
                self.close()
        if tag in VOID or tag == "html":
            return
        _, container, outside = self.open[-1]
        names = [(m[0].lower(), m[1] or m[2] or m[3]) for m in NAMED.findall(attributes)] if "=" in attributes else []
        if not outside and tag != "body" and tag not in ARTICLE:
            in_article = any(self.counts[t] > 0 for t in ARTICLE)
            outside = (tag in AROUND_TAGS and not (tag == "form" and forms or tag == "header" and in_article)
                       or bool(attributes) and stands_around(names, attributes))
        if not outside:
            if tag in INLINE:
                return
            if tag in CONTAINERS:
                classes = {re.sub(r"\d+", "#", c).replace("/", "|") for kind, value in names if kind == "class" for c in value.split()}
                self.parents.append(container)
                container = len(self.names)
                self.names.append(".".join([tag, *sorted(classes)]))
                self.sizes.append(0)
                self.spans.append([len(self.pieces)] * 2)
            elif tag == "h1" and self.title is None:
                self.title = container
        self.open.append((tag, container, outside))
        self.counts[tag] += 1

    def best(self) -> int:
        """The smallest container that holds most of the text and the title, but no part of an article."""
        with_title, at = set(), self.title
        while at is not None and at >= 0:
            with_title.add(at)
            at = self.parents[at]
        at = 0
        while self.names[at].split(".")[0] not in ARTICLE and (child := self.best_child[at]):
            if self.sizes[child] < MOST_TEXT * self.sizes[at] or with_title and child not in with_title:
                break
            at = child
        return at

    def path(self, container: int) -> str:
        steps = []
        while container >= 0:
            steps.append(self.names[container])
            container = self.parents[container]
        return "/".join(reversed(steps))

    def at_path(self, path: str) -> list[int]:
        """Containers at a path, in page order."""
        level = {0} if path.split("/")[0] == self.names[0] else set()
        for step in path.split("/")[1:]:
            if not level:
                break
            level = {n for n in range(min(level) + 1, len(self.names)) if self.parents[n] in level and self.names[n] == step}
        return sorted(level)

    def text(self, containers: Sequence[int]) -> str:
        """Text blocks of containers, a line each, with single spaces."""
        found = BLOCK.join("".join(self.pieces[slice(*self.spans[n])]) for n in containers)
        return "\n".join(filter(None, (" ".join(block.split()) for block in found.split(BLOCK))))


def read_page(html: str) -> Page:
    page = Page(html)
    return page if any(p.strip(BLOCK + " ") for p in page.pieces) else Page(html, forms=True)  # some pages are one form


def extract(html: str, winners: Sequence[str]) -> str:
    """Main text of a page: of its best container if that is one of its host's ``winners``, else of the first winner on it."""
    page = read_page(html)
    best = page.best()
    if winners and page.path(best) not in winners:
        for path in winners:
            if text := page.text(page.at_path(path)):
                return text
    return page.text([best])


def host(url: Column) -> Column:
    """Host of a URL in lower case, null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, "://([^/?#]*+)", 1)), F.lit(""))


def host_containers(df: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """For each ``host`` the ``containers`` (paths of tags and classes) that its pages prefer, most votes first.

    Every page with text gives one vote, to the container that holds most of its text. Those with a fifth of the
    host's votes win.
    """
    def vote(batches):
        for batch in batches:
            paths = []
            for html in batch.column(1).to_pylist():
                page = read_page(html)
                best = page.best()
                paths.append(page.path(best) if page.text([best]) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "container"])

    pages = df.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).where("host IS NOT NULL AND html IS NOT NULL")
    votes = (pages.mapInArrow(vote, "host string, container string").where("container IS NOT NULL")
             .groupBy("host", "container").agg(F.count(F.lit(1)).alias("votes")))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("less"), "container")))
    return votes.groupBy("host").agg(F.sum("votes").alias("all"), ranked.alias("ranked")).select(
        "host", F.transform(F.filter("ranked", lambda c: -c["less"] >= LEAST_SHARE * F.col("all")), lambda c: c["container"]).alias("containers"))


def main_text(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: one row per input row with its id, URL and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are left out. The
    containers of the article are those that most pages of the host agree on, so a page on which something else
    holds more text gives its article all the same. Blocks are lines, white space in them is one space.

    Null and empty pages have an empty text. Pages without a host agree with no others. Repeated rows come back
    repeated; each of them votes.
    """
    schema = StructType([df.schema[id_col], df.schema[url_col], StructField("text", StringType())])

    def run(batches):
        for batch in batches:
            texts = [extract(html, winners or ()) for html, winners in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=schema.fieldNames())

    pages = df.select(F.col(id_col), F.col(url_col), F.coalesce(html_col, F.lit("")).alias("_html"), host(F.col(url_col)).alias("host"))
    return (pages.join(host_containers(df, url_col, html_col), "host", "left")
            .select(id_col, url_col, "_html", "containers").mapInArrow(run, schema))
