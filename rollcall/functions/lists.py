"""Power lists: text such as ``['Agility', "Hunter's Instinct", 'Fire, Ice Control']``.

A valid list is ``[`` then zero or more elements separated by ``", "`` then ``]`` and nothing
else. An element is enclosed in single quotes (no single quote inside) or in double quotes
(no double quote inside); its value is the text between the quotes and may hold commas.

Parsing is done with JVM regular expressions and higher-order array functions, so it stays
inside whole-stage code generation. ``from_json`` is not used because it would interpret
backslash escapes inside element text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted element: single-quoted without a single quote inside, or double-quoted
# without a double quote inside.
ELEMENT_PATTERN = "'[^']*'|\"[^\"]*\""
# A whole list, matched possessively: without backtracking its length is not limited by
# the stack. \A and \z anchor at the very ends (``$`` would accept a final newline).
LIST_PATTERN = r"\A\[(?:(?:" + ELEMENT_PATTERN + r")(?:, (?:" + ELEMENT_PATTERN + r"))*+)?+\]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_power_list(c: Column | str) -> Column:
    """True when the text is a well-formed list, NULL when the text is NULL."""
    return _col(c).rlike(LIST_PATTERN)


def _elements(text: Column) -> Column:
    quoted = F.regexp_extract_all(text, F.lit(ELEMENT_PATTERN), 0)
    return F.transform(quoted, lambda e: F.substring(e, F.lit(2), F.char_length(e) - 2))


def strip_apostrophes(c: Column | str) -> Column:
    """Removes every apostrophe: ``Hunter's Instinct`` becomes ``Hunters Instinct``."""
    return F.replace(_col(c), F.lit("'"), F.lit(""))


def parse_power_list(c: Column | str, strict: bool = True, keep_apostrophes: bool = False) -> Column:
    """Array of the list's elements, in order, repeats kept; NULL for NULL text.

    With ``strict`` (the default) malformed text raises an error instead of losing the row.
    Without it, malformed text gives NULL. Apostrophes are removed unless
    ``keep_apostrophes`` is set.
    """
    text = _col(c)
    values = _elements(text)
    if not keep_apostrophes:
        values = F.transform(values, strip_apostrophes)
    valid = is_valid_power_list(text)
    bad = F.raise_error(F.concat(F.lit("malformed power list: "), text)) if strict else F.lit(None)
    return F.when(text.isNull(), F.lit(None)).when(valid, values).otherwise(bad)


def power_list_length(c: Column | str, strict: bool = True) -> Column:
    """Number of elements (repeats counted); NULL for NULL text."""
    parsed = parse_power_list(c, strict=strict, keep_apostrophes=True)
    return F.when(parsed.isNotNull(), F.size(parsed))
