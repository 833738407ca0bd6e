"""Name handling: base names, universes and case-folded match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between a base name and its qualifier in the staging models: "Base (Universe)".
QUALIFIER_DELIMITER = " ("
# Delimiter used by the profiling checks, which split on a bare parenthesis and keep the space.
BARE_DELIMITER = "("


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(c: Column | str, delimiter: str = QUALIFIER_DELIMITER) -> Column:
    """Text before the first ``delimiter``, or the whole text when it does not occur.

    ``substring_index`` takes a literal delimiter (``split`` would read it as a regular
    expression), so ``" ("`` needs no escaping. NULL stays NULL.
    """
    return F.substring_index(_col(c), delimiter, 1)


def fold_case(c: Column | str) -> Column:
    """Unicode lower case, used as a match key; no trimming."""
    return F.lower(_col(c))


def name_key(c: Column | str, delimiter: str = QUALIFIER_DELIMITER) -> Column:
    """Case-folded base name: the key every cross-source match uses."""
    return fold_case(base_name(c, delimiter))


def universe(c: Column | str) -> Column:
    """Text between the last ``" ("`` and the final ``")"``; NULL when the name has no such part.

    ``"Base (Clone) (Realm-4)"`` gives ``"Realm-4"``; ``"Base(Echo)"`` gives NULL.
    """
    name = _col(c)
    after_last = F.substring_index(name, QUALIFIER_DELIMITER, -1)
    has_part = name.contains(QUALIFIER_DELIMITER) & name.endswith(")")
    return F.when(has_part, F.substring(after_last, F.lit(1), F.char_length(after_last) - 1))
