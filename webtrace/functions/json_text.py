"""JSON texts as they are written: their string values, and a compact form that keeps keys and numbers."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING = r'"(?:[^"\\]++|\\.)*+"'
TOKEN = re.compile(rf'({STRING})(\s*+:)?|[^\s"]++', re.S)


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else."""
    values = F.from_json(F.concat(F.lit('{"v":['), text, F.lit("]}")), "v array<variant>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})["v"]
    return F.coalesce(F.size(values) == 1, F.lit(False))


def string_values(text: Column) -> Column:
    """String values at any depth of a JSON text, without keys; a text that is no JSON is one value itself."""
    strings = F.regexp_extract_all(text, F.lit(rf"(?s){STRING}(?:\s*+:)?+"), F.lit(0))
    values = F.array_join(F.filter(strings, lambda s: s.endswith('"')), ",")
    return F.when(is_json(text), F.from_json(F.concat(F.lit("["), values, F.lit("]")), "array<string>")).when(text.isNotNull(), F.array(text))


def compact_list(text: str, change: Callable[[str], str] = str) -> str | None:
    """A JSON list without white space and needless escapes, its string values changed; None for anything else.

    Keys and numbers stay as they are written.
    """
    def fail(name):
        raise ValueError(name)
    try:
        if not isinstance(json.loads(text, parse_constant=fail), list):
            return None
    except (ValueError, RecursionError):
        return None

    def token(match: re.Match) -> str:
        if match[1] is None:
            return match[0]
        value = json.loads(match[1])
        written = json.dumps(value if match[2] else change(value), ensure_ascii=False)
        # Half a surrogate pair is no character of its own: it stays an escape.
        written = re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", written)
        return written + ":" * bool(match[2])
    return "".join(token(m) for m in TOKEN.finditer(text))
