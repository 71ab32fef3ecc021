"""Personal data against plain pattern search, and disguised identifiers. All identifiers are made up for the tests."""

import re

import pytest

from tests.llm.rows import documents, odd_rows
from webtrace.llm import pii_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if holds(kind, m[0])]


def private():
    return [
        (3000, "é a.b@c.example x@y.z@w.v @q.r@s.t __@a.b..c d@e f@g.h_i@j.k @@l@m.n", "a"),
        (3001, "1.2.3.4.5.6.7.8 300.1.2.3.4 01.002.0003.4 255.255.255.255 1.2.3 12.1.1.256", "a"),
        (3002, "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 " + "7" * 5000 + " 5 6 4111  1111 1111 1111", "a"),
        (3003, "ß +1 (555) 010-9999 x +49 30 12 +1 23 +1-555-010-9999. +12345678901234567 ++1 555 010 9999(", "a"),
        (3004, "a@b " * 300 + "@" * 300 + "q@w.e", "a"),
    ]


def test_plain_spans_match_plain_search(spark):
    rows = odd_rows() + private()
    found = pii_spans.find_personal_data(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, [tuple(s) for s in r.plain]) for r in found), key=repr) == \
        sorted(((i, plain_spans(t)) for i, t, _ in rows), key=repr)
    assert all({tuple(s) for s in r.plain} <= {tuple(s) for s in r.spans} for r in found)
    assert pii_spans.find_personal_data(documents(spark, [])).collect() == []


@pytest.mark.parametrize("kind, hidden", [
    ("email", "jane.doe [at] mail (dot) example [dot] com"), ("email", "jane at mail dot example dot com"),
    ("email", "jаne@mаil.exаmple"), ("email", "ja​ne@ma​il.example"), ("email", "ｊａｎｅ＠ｍａｉｌ．ｃｏｍ"),
    ("phone", "+one five five five zero one zero nine nine nine nine"), ("phone", "plus one five five five zero one zero nine nine"),
    ("ip", "10[.]0[.]0[.]7"), ("ip", "10 dot 0 dot 0 dot 7"), ("card", "four one one one 1111 1111 1111"),
])
def test_disguised_spans_lie_where_they_stand(kind, hidden):
    text = f"Írd über, {hidden}! Nothing else"
    plain, spans = pii_spans.personal_data(text.encode())
    found = [text[start:end] for k, start, end in spans if k == kind]
    assert len(spans) == 1 and hidden in found or (kind == "email" and found and hidden.startswith("ja​"))


@pytest.mark.parametrize("kind, hidden", [
    ("card", "4111 1111 1111 11 one one"), ("card", "4111 1111 1111 111 one"), ("phone", "+1 555 010 nine 9 nine 9"),
    ("phone", "plus one (555) 010-9999"), ("ip", "10.0.0.seven"), ("email", "jane\xa0at\xa0mail\xa0dot\xa0com"),
])
def test_disguises_are_found_in_texts_without_other_signs(kind, hidden):
    text = f"Note: {hidden}, nothing else"
    plain, spans = pii_spans.personal_data(text.encode())
    assert [(k, text[start:end]) for k, start, end in spans if k == kind and (k, start, end) not in plain] == [(kind, hidden)]


@pytest.mark.parametrize("hidden", [
    *(f"jane at firm dot {end}" for end in ("ch", "ca", "pl", "se", "br", "jp", "ru", "biz", "me", "co dot jp")),
    "jane [at] firm dot ch", "jane [at] firm dot berlin", "jane@mail dot firm dot berlin", "jane (at) firm [dot] berlin",
])
def test_spelled_addresses_have_any_usual_ending(hidden):
    text = f"Write to {hidden}, please"
    assert [text[start:end] for _, start, end in pii_spans.personal_data(text.encode())[1]] == [hidden]


def test_parts_of_an_address_may_have_many_zeros():
    assert pii_spans.personal_data(b"0" * 6000 + b"1.2.3.4")[0] == [("ip", 0, 6007)]


def test_clean_text_stays_clean():
    for text in ["We met at noon. Dot was there, one or two three times.", "Привет, мир", "Look at the dot on it", "Look at the dot in the middle", "a [at] b"]:
        assert pii_spans.personal_data(text.encode()) == ([], [])
