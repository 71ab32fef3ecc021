"""HTML expressions built from JVM regular expressions and higher-order array functions.

Pages are split into tokens the way a browser-style parser does: ``script`` and ``style`` bodies are
raw text, comments and declarations are markup, and everything else is either a tag or a text node.
Entities in text are decoded with the HTML5 named-entity table of the Python standard library
(shipped once as a constant map literal) plus numeric references.
"""

from __future__ import annotations

import html.entities
import json
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from webtrace.functions.text import py_strip

# Possessive runs: they never backtrack, so texts and tags of any length match without deep recursion.
_ATTRS = r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+"""
# Raw-text elements, comments and their bodies (an unclosed one runs to the end of the page).
COMMENT_RE = r"<!--.*?(?:-->|$)"
SCRIPT_STYLE_RE = rf"<script\b{_ATTRS}>.*?(?:</script\s*>|$)|<style\b{_ATTRS}>.*?(?:</style\s*>|$)"
RAW_BLOCK_RE = f"{COMMENT_RE}|{SCRIPT_STYLE_RE}"
TEMPLATE_BLOCK_RE = rf"<template\b{_ATTRS}>.*?(?:</template\s*>|$)"
# A start tag, end tag, doctype/declaration or processing instruction.
TAG_RE = rf"<(?:[A-Za-z!?]|/[A-Za-z]){_ATTRS}>"
# Text: anything up to the next '<' that starts markup.
TEXT_RE = r"(?:[^<]++|<(?![A-Za-z!?/]))++"
# Lossless tokenisation used for rewriting: raw blocks, tags, text, and a stray '<'.
TOKEN_RE = f"(?is){RAW_BLOCK_RE}|{TAG_RE}|{TEXT_RE}|<"
# Everything that separates text nodes when extracting visible text (templates are hidden).
_NON_TEXT_RE = f"(?is){RAW_BLOCK_RE}|{TEMPLATE_BLOCK_RE}|{TAG_RE}"

_ENTITY_SEGMENTS_RE = r"&#[xX][0-9a-fA-F]+;?|&#[0-9]+;?|&[A-Za-z][A-Za-z0-9]*;?|[^&]+|&"


@lru_cache(maxsize=1)
def _entity_map_json() -> str:
    # Named character references as defined by HTML5 (keys with and without the ';').
    return json.dumps(html.entities.html5, ensure_ascii=True)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _codepoint_char(hex_digits: Column) -> Column:
    """Character for a code point given in hex; U+FFFD for 0, surrogates and out-of-range values."""
    h = F.upper(F.regexp_replace(hex_digits, "^0+", ""))
    cp = F.conv(F.when(h == "", F.lit("0")).otherwise(h), 16, 10).cast("bigint")
    bad = (F.length(h) > 6) | (cp == 0) | (cp > 0x10FFFF) | cp.between(0xD800, 0xDFFF)
    return F.when(bad, F.lit("\ufffd")).otherwise(F.decode(F.unhex(F.lpad(h, 8, "0")), "utf-32"))


def decode_entities(c) -> Column:
    """html.unescape() for named (HTML5) and numeric character references."""
    c = _col(c)
    names = F.from_json(F.lit(_entity_map_json()), "map<string,string>")

    def one(seg: Column) -> Column:
        hex_ref = F.regexp_extract(seg, r"^&#[xX]([0-9a-fA-F]+);?$", 1)
        dec_ref = F.regexp_extract(seg, r"^&#([0-9]+);?$", 1)
        dec_hex = F.when(F.length(dec_ref) > 8, F.lit("FFFFFFFF")).otherwise(F.conv(dec_ref, 10, 16))
        named = F.element_at(names, F.substring(seg, 2, 1 << 20))
        return (F.when(seg.startswith("&#x") | seg.startswith("&#X"), _codepoint_char(hex_ref))
                .when(seg.startswith("&#") & (dec_ref != ""), _codepoint_char(dec_hex))
                .when(seg.startswith("&") & named.isNotNull(), named)
                .otherwise(seg))

    segments = F.regexp_extract_all(c, F.lit(_ENTITY_SEGMENTS_RE), 0)
    decoded = F.array_join(F.transform(segments, one), "")
    return F.when(F.instr(c, "&") > 0, decoded).otherwise(c)


def escape_text(c) -> Column:
    """Minimal escaping for a text node written back into markup."""
    c = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def escape_attr(c) -> Column:
    """Escaping for a double-quoted attribute value."""
    c = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    return F.replace(c, F.lit('"'), F.lit("&quot;"))


def text_nodes(html) -> Column:
    """Array of visible text nodes: decoded, stripped, blanks dropped, in document order.

    Script, style and template content, comments and the doctype are not text.
    """
    pieces = F.split(_col(html), _NON_TEXT_RE)
    stripped = F.transform(pieces, lambda p: py_strip(decode_entities(p)))
    return F.filter(stripped, lambda p: p != "")


def visible_text(html) -> Column:
    """Text nodes joined by one space (null for null HTML)."""
    return F.array_join(text_nodes(html), " ")


def tokens(html) -> Column:
    """Lossless token array of a page: concatenating the tokens gives the page back."""
    return F.regexp_extract_all(_col(html), F.lit(TOKEN_RE), 0)


def is_text_token(tok: Column) -> Column:
    return ~tok.rlike(r"^<(?:[A-Za-z!?]|/[A-Za-z])")


VOID_TAGS = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr")


def texts_in_templates(html: Column, toks: Column) -> Column:
    """Positions (from 0) of the text tokens of a page whose parent element is a ``template``."""
    def step(state: Column, item: Column) -> Column:
        tok, opened, inside = item["tok"], state["opened"], state["inside"]
        tag = F.lower(F.regexp_extract(tok, r"^</?([A-Za-z][^\s/>]*)", 1))
        rest = F.slice(opened, F.array_position(opened, tag).cast("int") + 1, F.size(opened))
        return F.struct(
            F.when(tag.isin("", "script", "style", *VOID_TAGS), opened)
            .when(tok.startswith("</"), F.when(F.array_contains(opened, tag), rest).otherwise(opened))
            .otherwise(F.concat(F.array(tag), opened)).alias("opened"),
            F.when(is_text_token(tok) & F.coalesce(F.get(opened, F.lit(0)) == "template", F.lit(False)),
                   F.concat(inside, F.array(item["i"]))).otherwise(inside).alias("inside"))

    none = F.array().cast("array<int>")
    items = F.transform(toks, lambda tok, i: F.struct(tok.alias("tok"), i.alias("i")))
    start = F.struct(F.array().cast("array<string>").alias("opened"), none.alias("inside"))
    return F.when(html.rlike(r"(?i)<template\b"), F.aggregate(items, start, step)["inside"]).otherwise(none)


# One attribute (name with optional value) inside a start tag. Possessive, so that tags with any number of
# attributes are read without recursion.
_ATTR_PAIR = r"""[^\s"'>/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+"""


def _up_to_attr(name: str) -> str:
    """Pattern of a start tag up to the first attribute ``name`` with a value, its equals sign included."""
    wanted = rf"{name}\s*+="
    return rf"""<[A-Za-z][^\s/>]*+(?:[\s/"'=]++|(?!{wanted}){_ATTR_PAIR})*+{wanted}\s*+"""


def tag_attr(tag: Column, name: str) -> Column:
    """Raw value of attribute ``name`` in a start tag (quotes removed, entities kept); null if absent."""
    pat = rf"""(?is)^{_up_to_attr(name)}("[^"]*+"|'[^']*+'|[^\s"'>]++)"""
    value = F.regexp_extract(tag, pat, 1)
    return F.when(value != "", F.when(value.rlike("""^["']"""), F.substring(value, F.lit(2), F.length(value) - 2)).otherwise(value))


def replace_tag_attr(tag: Column, name: str, new_value: Column) -> Column:
    """The tag with attribute ``name``'s value replaced by ``new_value`` (double-quoted, escaped)."""
    pat = rf"""(?is)^({_up_to_attr(name)})(?:"[^"]*+"|'[^']*+'|[^\s"'>]++)(.*+)$"""
    head = F.regexp_extract(tag, pat, 1)
    tail = F.regexp_extract(tag, pat, 2)
    return F.concat(head, F.lit('"'), escape_attr(new_value), F.lit('"'), tail)
