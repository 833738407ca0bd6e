"""Overall score text: integer text, ``∞`` (unbounded), ``-`` (no score) or NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel texts and the numbers they stand for in the mean score.
UNBOUNDED_TEXT = "∞"
UNBOUNDED_VALUE = 10000
NO_SCORE_TEXT = "-"
NO_SCORE_VALUE = 0

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """Optional sign and decimal digits, no spaces, within the 32-bit integer range."""
    text = _col(c)
    return text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull()


def is_accepted_score(c: Column | str) -> Column:
    """NULL, a sentinel, or integer text."""
    text = _col(c)
    return (
        text.isNull()
        | (text == F.lit(UNBOUNDED_TEXT))
        | (text == F.lit(NO_SCORE_TEXT))
        | F.coalesce(is_integer_text(text), F.lit(False))
    )


def map_score(c: Column | str, strict: bool = True) -> Column:
    """Integer value of a score: ``∞`` is 10000, ``-`` is 0, NULL stays NULL.

    Other text raises an error under ``strict`` (the default), or gives NULL without it.
    The check is explicit, so the result does not depend on the session's ANSI setting.
    """
    text = _col(c)
    bad = F.raise_error(F.concat(F.lit("unreadable overall score: "), text)) if strict else F.lit(None)
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(text == F.lit(UNBOUNDED_TEXT), F.lit(UNBOUNDED_VALUE))
        .when(text == F.lit(NO_SCORE_TEXT), F.lit(NO_SCORE_VALUE))
        .when(is_integer_text(text), text.try_cast("int"))
        .otherwise(bad.cast("int"))
    )
