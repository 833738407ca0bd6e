"""Column expressions evaluated inside the JVM (no Python UDFs)."""

from rollcall.functions.names import base_name, fold_case, name_key, universe
from rollcall.functions.lists import (
    is_valid_power_list,
    parse_power_list,
    power_list_length,
    strip_apostrophes,
)
from rollcall.functions.scores import is_integer_text, is_accepted_score, map_score

__all__ = [
    "base_name",
    "fold_case",
    "name_key",
    "universe",
    "is_valid_power_list",
    "parse_power_list",
    "power_list_length",
    "strip_apostrophes",
    "is_integer_text",
    "is_accepted_score",
    "map_score",
]
