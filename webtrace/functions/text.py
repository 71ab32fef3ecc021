"""Text expressions that follow Python string semantics on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split()/str.strip() treat as whitespace, as one regex class.
PY_WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# Runs of white space that are not one space already.
GAPS = f"(?! (?!{PY_WS})){PY_WS}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """str.strip(): remove leading and trailing Python whitespace."""
    return F.regexp_replace(_col(c), f"^{PY_WS}+|{PY_WS}+$", "")


def collapse_ws(c) -> Column:
    """' '.join(s.split()): runs of whitespace become one space, ends trimmed."""
    return F.trim(F.regexp_replace(_col(c), GAPS, " "))


def non_empty(c) -> Column:
    """Python truthiness of an optional string: non-null and not ''."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def nullif_empty(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)
