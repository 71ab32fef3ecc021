"""Decide which pages to keep by rules on their URLs, and carry blocks over to their aliases."""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from html.entities import html5
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrace.llm.components import connected_components
from webtrace.llm.tables import stored

ATTRIBUTE = r"""\s*=\s*["']?([^"'\s>]+)"""
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref""" + ATTRIBUTE
BASE = r"""(?i)<base\b[^>]*?\bhref""" + ATTRIBUTE
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl""" + ATTRIBUTE

REFERENCE = re.compile("&(?:(#[0-9]+;?|#[xX][0-9a-fA-F]+;?)|([A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=]))))")


class UrlRule(NamedTuple):
    """Allow or block a host with all its subdomains, from a path on."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered])


def page_address(url: Column) -> Column:
    """Host, path and query of a URL: what tells one page from another, whatever the scheme or fragment."""
    query = F.coalesce(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), F.lit(""))
    return F.concat(url_host(url), F.regexp_replace(url_path(url), "^$", "/"), query)


def decoded(value: str) -> str:
    """An attribute's value without character references; in ``?a=1&copy=2`` there is none."""
    return REFERENCE.sub(lambda m: html.unescape(m[0]) if m[1] else html5.get(m[2], m[0]), value)


def resolved(page: str, target: str) -> str | None:
    """The whole URL of a link target on a page; none for one that is no page, such as ``mailto:``."""
    if scheme := re.match("[A-Za-z][A-Za-z0-9+.-]*:(//)?", target):
        return target if scheme[1] else None
    if target.startswith("//"):
        return "http:" + target
    host, path, query = re.match(r"(?s)(.*?://[^/?#]*)([^?#]*)([^#]*)", page).groups()
    to, to_query = re.match(r"(?s)([^?#]*)([^#]*)", target).groups()
    if not to:
        return host + path + (to_query or query)
    segments = (to if to.startswith("/") else path[:path.rfind("/") + 1] + to).removeprefix("/").split("/")
    kept = []
    for segment in segments:
        if segment == "..":
            del kept[-1:]
        elif segment != ".":
            kept.append(segment)
    if segments[-1] in (".", ".."):
        kept.append("")
    return f"{host}/{'/'.join(kept)}{to_query}"


def link_target(page: str, base: str, target: str) -> str | None:
    """Where a link on a page leads, by the page's ``<base>`` if it has one."""
    return resolved(base and resolved(page, decoded(base)) or page, decoded(target))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links ``a``, ``b`` between the addresses of pages and those that they redirect to or name as canonical.

    Targets may have character references and be relative to the page.
    """
    targets = F.filter(F.array(*[F.regexp_extract(html_col, p, 1) for p in (CANONICAL, REFRESH)]), lambda t: t != "")
    found = pages.where(F.col(url_col).contains("://")).select(
        F.col(url_col).alias("_url"), F.regexp_extract(html_col, BASE, 1).alias("_base"), F.explode(targets).alias("_to"))
    whole = found.select("_url", F.udf(link_target, "string")("_url", "_base", "_to").alias("_to")).where("_to IS NOT NULL")
    return whole.select(page_address(F.col("_url")).alias("a"), page_address(F.col("_to")).alias("b")).distinct()


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Allow or block every page: id, ``host``, ``path``, ``rule`` (host and path, else null) and ``verdict``.

    The longest fitting rule decides. Pages without one take part in redirect equivalence: ``links``
    (``a``, ``b``: page addresses; by default what the pages themselves state, see ``page_links``) tie
    aliases together, and if a rule blocks any address of such a group, its members without a rule are
    blocked too. An explicit allow takes precedence: its page stays allowed. All else is allowed, pages
    with a null URL or one without host among them. Repeated rows get the same verdict.
    """
    links = stored(page_links(pages, url_col, html_col) if links is None else links.select("a", "b"))
    groups = stored(connected_components(links))
    own_host, rest = F.regexp_extract("node", "^[^/?#]*", 0), F.regexp_extract("node", "^[^/?#]*([^?#]*)", 1)
    blocked = (groups.where(fitting_rule(own_host, rest, rules)["verdict"] == "block").select("component").distinct()
               .join(groups, "component").select(F.col("node").alias("_address"), F.lit(True).alias("_blocked")))
    judged = (pages.select(id_col, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), page_address(F.col(url_col)).alias("_address"))
              .withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
              .join(blocked, "_address", "left"))
    return judged.select(id_col, "host", "path", F.col("_fit")["rule"].alias("rule"), F.coalesce(
        F.col("_fit")["verdict"], F.when(F.col("_blocked"), F.lit("block")), F.lit("allow")).alias("verdict"))
