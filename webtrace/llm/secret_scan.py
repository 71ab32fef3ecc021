"""Find secrets in texts with a trigram index that spares most texts most of the patterns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as code
from re import _parser

import numpy as np
from pyspark.sql import DataFrame

from webtrace.llm.spans import SPANS, Span, in_characters, span_arrays
from webtrace.llm.texts import map_texts

MOST_STRINGS = 64
INDEX_BYTES = 1 << 22


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the match (or one group of it) must be to count."""

    kind: str
    pattern: bytes
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", rb"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)", 8, 2),
    Rule("access", rb"AKIA[A-Z0-9]+", 16),
    Rule("hex", rb"[0-9a-f]{32,}"),
)
# Published formats of well-known credentials.
MORE_RULES = (
    Rule("github", rb"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", rb"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("google", rb"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", rb"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", rb"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", rb"-----BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----"),
)

Trigrams = frozenset[bytes]
Query = list[frozenset[Trigrams]]


def _strings(item) -> list[str] | None:
    """Every string that one item of a parsed pattern can match, if they are few."""
    op, value = item
    if op is code.LITERAL:
        return [chr(value)]
    if op is code.AT:
        return [""]
    if op is code.IN and all(o is code.LITERAL for o, _ in value):
        return [chr(c) for _, c in value]
    if op is code.SUBPATTERN:
        return _joined(value[-1])
    if op is code.BRANCH:
        ways = [_joined(way) for way in value[1]]
        return None if None in ways else [s for way in ways for s in way]
    if op is code.MAX_REPEAT and value[1] == 1:
        own = _joined(value[2])
        return None if own is None else own + [""] * (value[0] == 0)
    return None


def _joined(items) -> list[str] | None:
    parts = [_strings(i) for i in items]
    if None in parts or np.prod([float(len(p)) for p in parts]) > MOST_STRINGS:
        return None
    return ["".join(p) for p in product(*parts)]


def trigram_query(pattern: bytes) -> Query:
    """Trigrams that a text must hold, in lower case, to match a pattern.

    All entries of the result must be met; an entry is met by any of its sets, a set by all of its
    trigrams. An empty result says that the pattern has no mandatory trigrams.
    """
    query, runs = [], [""]

    def close():
        sets = {frozenset(s.lower().encode()[i:i + 3] for i in range(len(s) - 2)) for s in runs}
        if all(sets):
            query.append(frozenset(sets))

    for item in _parser.parse(pattern):
        ways = _strings(item)
        if ways is None or len(ways) * len(runs) > MOST_STRINGS:
            close()
            runs = ways if ways and len(ways) <= MOST_STRINGS else [""]
        else:
            runs = [r + w for r in runs for w in ways]
    close()
    return query


class Scanner:
    """Finds the secrets of some rules in batches of texts."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
        grams = sorted({g for _, _, query in self.rules for entry in query for grams in entry for g in grams})
        self.row = {g: i + 1 for i, g in enumerate(grams)}
        self.wanted = np.zeros(1 << 24, np.uint16)
        for gram, i in self.row.items():
            self.wanted[int.from_bytes(gram, "big")] = i

    def postings(self, texts: Sequence[bytes]) -> np.ndarray:
        """For every trigram that some rule asks for (rows from 1), which of the texts hold it."""
        held = np.zeros((len(self.row) + 1, len(texts)), bool)
        joined = np.frombuffer(b"\0".join(texts).lower() + b"\0\0", np.uint8).astype(np.uint32)
        grams = self.wanted[(joined[:-2] << 16) | (joined[1:-1] << 8) | joined[2:]]
        at = np.flatnonzero(grams)
        ends = np.cumsum([len(t) + 1 for t in texts])
        held[grams[at], np.searchsorted(ends, at, side="right")] = True
        return held

    def candidates(self, query: Query, held: np.ndarray) -> np.ndarray:
        """Positions of the texts that hold what a query asks for; all of them if it asks for nothing."""
        met = np.ones(held.shape[1], bool)
        for entry in query:
            met &= np.logical_or.reduce([held[[self.row[g] for g in grams]].all(axis=0) for grams in entry])
        return np.flatnonzero(met)

    def scan(self, texts: Sequence[bytes]) -> Iterator[list[Span]]:
        """The spans of every text, by start, then in the order of the rules."""
        held = self.postings(texts)
        found: list[list[Span]] = [[] for _ in texts]
        for rule, pattern, query in self.rules:
            for i in self.candidates(query, held):
                found[i] += [(rule.kind, *m.span()) for m in pattern.finditer(texts[i])
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return (in_characters(t, sorted(spans, key=lambda s: s[1])) for t, spans in zip(texts, found))


def find_secrets(df: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Id and ``spans`` (array of kind, start, end in characters) of the secrets in every row's text.

    Matches of one rule do not overlap; those of different rules may. Each batch of texts gets an
    inverted index of the trigrams that the patterns cannot do without; a pattern runs only over texts
    that its trigrams leave, or over all if it has none. The index holds a few megabytes of text at a
    time, or one longer text. Null and empty texts have no spans, repeated rows the same ones.
    """
    def score(texts):
        scanner, found, start = Scanner(rules), [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= INDEX_BYTES):
                size += len(texts[end])
                end += 1
            found += scanner.scan(texts[start:end])
            start = end
        return [span_arrays(found)]
    return map_texts(df, score, [SPANS], id_col, text_col)
