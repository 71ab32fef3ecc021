"""Exports, audit, derived workflows and page differences, recomputed row by row in plain Python."""

import json
import os
import re

import pytest
from webtrace.functions.json_text import compact_list


def low(value):
    return value is not None, value.encode() if isinstance(value, str) else value if value is not None else 0


def test_compact_lists_keep_numbers_and_keys():
    text = '[ {"a\\u0062 ": "x \\u00e9\\/\\n", "n": 1.50e3, "o": {"k" : [1 , -0]}} , "\\ud800", "q\\"" ]'
    assert compact_list(text) == '[{"ab ":"x é/\\n","n":1.50e3,"o":{"k":[1,-0]}},"\\ud800","q\\""]'
    assert compact_list('["a", {"a": "a"}]', str.upper) == '["A",{"a":"A"}]'
    assert [compact_list(t) for t in ("", "{}", "[1", "[NaN]", "1", "[1] 2")] == [None] * 6
