"""Find personal data in texts, plain or disguised, and say where it stands in the source."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from webtrace.llm.spans import SPANS, Span, in_characters, span_arrays
from webtrace.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Where digits run on, a match can only begin at their first: the lookbehind spares the other starts.
IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")


def emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Addresses, found from their domains; each character before an @ is looked at once."""
    after = 0
    for m in DOMAIN.finditer(text):
        before = text[max(after, text.rfind(b"@", after, m.start()) + 1):m.start()]
        if local := len(before) - len(before.rstrip(LOCAL_PART)):
            yield m.start() - local, m.end()
            after = m.end()
        else:
            after = max(after, m.start() + 1)


def digits_of(text: bytes) -> bytes:
    return bytes(c for c in text if 48 <= c <= 57)


def passes_luhn(digits: bytes) -> bool:
    """Whether the digits, every second from the right doubled and its digits added, sum to a multiple of 10."""
    values = [c - 48 for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def identifiers(text: bytes) -> list[Span]:
    """Identifiers written plainly, in bytes, by kind and then by start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p) < 4 and int(p or b"0") < 256 for p in (part.lstrip(b"0") for part in m[0].split(b".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if m.end() - m.start() >= 13 and 13 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


# Letters of other scripts that look like Latin ones, each above the letter it stands for.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТУХаеорсухіјѕԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧανορ",
    "ABEKMHOPCTYXaeopcyxijsdqwhABEZHIKMNOPTYXavop")
FULL_WIDTH = {c + 0xFEE0: c for c in range(0x21, 0x7F)}
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
AT, DOT = "(?:at|@|arroba)", "(?:dot|[.]|punto|punkt|point)"
OPEN, CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
LABEL = r"[A-Za-z0-9-]{1,63}"
# Endings that make "name at host dot com" an address and not prose: those of countries and common generic ones.
COUNTRIES = """ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf
    cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl
    gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la
    lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr
    nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx
    sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split()
GENERIC = """com org net edu gov mil int arpa info biz name pro aero coop museum jobs mobi travel tel asia cat post io dev app xyz
    online site website store shop tech cloud blog email club agency digital wiki example test""".split()
SPELLED_END = rf"(?:{'|'.join(COUNTRIES + GENERIC)})\b"
# Endings that are words too: "at the dot in the middle" is prose.
PROSE = (r"(?:the|an?|this|that|each|every|which|its?|his|her|my|your|our|their|one)\s+dot\s+"
         r"(?:am|as|at|be|by|do|in|is|me|my|no|so|to|us|name|post|test|online)\b")


@dataclass
class Aligned:
    """A rewritten text; ``starts`` and ``ends`` give, for each character, the source characters it stands for."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str) -> Aligned:
        return cls(text, np.arange(len(text)), np.arange(1, len(text) + 1))

    def rewrite(self, pattern: re.Pattern, to: Callable[[re.Match], str]) -> Aligned:
        """Replace every match; all characters of a replacement stand for the whole match."""
        texts, starts, ends, after = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = to(m)
            texts += [self.text[after:m.start()], new]
            starts += [self.starts[after:m.start()], np.full(len(new), self.starts[m.start()])]
            ends += [self.ends[after:m.start()], np.full(len(new), self.ends[m.end() - 1])]
            after = m.end()
        if not after:
            return self
        return Aligned("".join(texts) + self.text[after:], np.concatenate([*starts, self.starts[after:]]),
                       np.concatenate([*ends, self.ends[after:]]))


# The transducers, in order. An @ or a dot may be spelled in brackets, or as words within a whole address.
STEPS: tuple[tuple[re.Pattern, Callable[[re.Match], str]], ...] = (
    (re.compile("[\u200b-\u200f\u2060\ufeff]"), lambda m: ""),
    (re.compile("[\U0001d400-\U0001d7ff]"), lambda m: unicodedata.normalize("NFKC", m[0])),
    (re.compile(OPEN + AT + CLOSE, re.I), lambda m: "@"),
    (re.compile(OPEN + DOT + CLOSE, re.I), lambda m: "."),
    (re.compile(rf"(?<=[A-Za-z0-9])\s+at\s+(?!{PROSE})(?={LABEL}\s+dot\s+(?:{LABEL}\s+dot\s+)*{SPELLED_END})", re.I), lambda m: "@"),
    (re.compile(rf"(?<=[A-Za-z0-9])\s+dot\s+(?=(?:{LABEL}\s+dot\s+)*{SPELLED_END})|(?<=[0-9])\s+dot\s+(?=[0-9])", re.I),
     lambda m: "."),
    # After a written @ any ending will do.
    (re.compile(rf"(?<=[A-Za-z0-9._%+-])@{LABEL}(?:\s+dot\s+{LABEL})+", re.I), lambda m: re.sub(r"(?i)\s+dot\s+", ".", m[0])),
    (re.compile(rf"\bplus\s+(?={DIGIT}\b)", re.I), lambda m: "+"),
    (re.compile(rf"\b({DIGIT})\b(?:[\s-]{{1,3}}(?={DIGIT}\b))?", re.I), lambda m: str(DIGIT_WORDS.index(m[1].lower()))),
)
# A text needs the transducers only if one of these is in it: bytes of other scripts and of invisible, full-width
# or styled characters, bracketed or spelled signs, a spelled digit next to another or to a written one.
SPACE = rb"(?:[\s\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe3\x80\x80)"  # what \s matches in a string
BETWEEN = rb"(?:" + SPACE + rb"|[().-])*+"  # what may stand between the digits of an identifier
DISGUISES = tuple(map(re.compile, (
    rb"[\xcd-\xd4\xe2\xef\xf0]",
    f"{OPEN}(?:{AT}|{DOT}){CLOSE}".encode().replace(rb"\s", SPACE),
    rb"dot" + SPACE,
    rb"\b%b\b%b(?:[0-9]|%b\b)|[0-9]%b\b%b\b" % (DIGIT.encode(), BETWEEN, DIGIT.encode(), BETWEEN, DIGIT.encode()),
)))


def personal_data(text: bytes) -> tuple[list[Span], list[Span]]:
    """Identifiers of a UTF-8 text in characters, by kind and then by start: first those written plainly, then
    all, with the disguised ones that touch no plain one of their kind."""
    found = in_characters(text, identifiers(text))
    lower = text.lower()
    if not any(d.search(lower) for d in DISGUISES):
        return found, found
    source = text.decode("utf-8", "replace")
    aligned = Aligned.of(source.translate(FULL_WIDTH).translate(LOOKALIKES))
    for pattern, to in STEPS:
        aligned = aligned.rewrite(pattern, to)
    normal = aligned.text.encode("utf-8", "replace")
    taken = {kind: np.zeros(len(source), bool) for kind in KINDS}
    for kind, start, end in found:
        taken[kind][start:end] = True
    more = []
    for kind, start, end in in_characters(normal, identifiers(normal)):
        start, end = int(aligned.starts[start]), int(aligned.ends[end - 1])
        if not taken[kind][start:end].any():
            more.append((kind, start, end))
    return found, sorted(found + more, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every row's text: id, ``plain`` (what is written plainly) and ``spans`` (that and what
    is disguised), arrays of kind, start and end in source characters.

    Plain identifiers are searched in the text as it is. Then chained rewrites turn look-alike letters,
    spelled digits and disguised signs into plain ones, each keeping the source position of every
    character, so that what is found in the result is reported where it stands in the source. Null and
    empty texts have no spans; repeated rows have the same ones.
    """
    def score(texts):
        plain, spans = zip(*map(personal_data, texts)) if texts else ((), ())
        return [span_arrays(plain), span_arrays(spans)]
    return map_texts(df, score, [StructField("plain", SPANS.dataType), SPANS], id_col, text_col)
