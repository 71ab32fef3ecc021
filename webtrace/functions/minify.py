"""Scripts and style sheets without comments and spare white space; the contents of strings stay as they are."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_COMMENT = r"/\*[\s\S]*?\*/"
STRING = r'"[^"\\\n]*+(?:\\[\s\S][^"\\\n]*+)*+"' + r"|'[^'\\\n]*+(?:\\[\s\S][^'\\\n]*+)*+'"
TEMPLATE = r"`(?:[^`\\$]|\\[\s\S]|\$(?!\{)|\$\{[^`{}]*+\})*+`"
# A slash opens a regular expression only where a value may start.
VALUE_STARTS = r"(?<=[(,=:\[!&|?{;]\s{0,99}|\breturn\s{0,99}|\A\s{0,99})"
REGEX = VALUE_STARTS + r"/(?![*/])(?:[^/\\\[\n]|\\.|\[(?:[^\]\\\n]|\\.)*+\])++/"
# After a bracket a slash may divide or open a regular expression, which only a parser can tell.
UNCLEAR = r"[)}]\s*+/(?![/*])[^/\n]++/(?![/*])"


def _without_gaps(code: Column, literals: str, gap: str, spaces_beside: str, lines_after: str, lines_before: str,
                  comment: str) -> Column:
    """``code`` with every run of ``gap`` as one line break or space, or nothing beside the characters given.
    A run of comments alone becomes ``comment``.

    Code in which a quote is left over, so that its strings are not known, stays as it is.
    """
    found = F.regexp_extract_all(code, F.lit(rf"{literals}|(?:{gap})++|[^\s\"'`/]++|[\s\S]"), F.lit(0))

    def joined(tokens: Column) -> Column:
        def token(t: Column, at: Column) -> Column:
            before, after = F.right(F.get(tokens, at - 1), F.lit(1)), F.left(F.get(tokens, at + 1), F.lit(1))
            line = F.when(before.isin(*lines_after) | after.isin(*lines_before), "").otherwise("\n")
            space = F.when(before.isin(*spaces_beside) | after.isin(*spaces_beside), "").when(
                F.regexp_replace(t, BLOCK_COMMENT, "") == "", comment).otherwise(" ")
            return F.when(t.rlike(rf"\A(?:{gap})"), F.when(t.contains("\n"), line).otherwise(space)).otherwise(t)

        unclear = F.exists(tokens, lambda t: t.isin('"', "'", "`"))
        return F.when(unclear, code).otherwise(F.array_join(F.transform(tokens, token), ""))

    # As the one element of an array, the tokens are found once and not again for each of them.
    return F.get(F.transform(F.array(found), joined), F.lit(0))


def minify_script(code: Column) -> Column:
    """JavaScript without comments and spare white space. Line breaks that may end a statement stay.

    Scripts that cannot be read without a parser stay as they are: with templates inside templates, or a slash
    after a bracket that may open a regular expression.
    """
    gap = rf"\s|//[^\n]*+|{BLOCK_COMMENT}"
    short = _without_gaps(code, f"{STRING}|{TEMPLATE}|{REGEX}", gap, "{}()[];,=:&|?", "{;,([", "};,)]", comment=" ")
    return F.when(code.rlike(UNCLEAR), code).otherwise(short)


def minify_style(code: Column) -> Column:
    """CSS without comments and spare white space."""
    return _without_gaps(code, STRING, rf"\s|{BLOCK_COMMENT}", "{};,", "{};,", "{};,", comment="")
