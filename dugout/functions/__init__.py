"""Column expressions and argument rules shared by readers and jobs."""

from dugout.functions.filters import (
    DEFAULT,
    GAME_TYPES,
    POSITIONS,
    as_values,
    either_side,
    flag_sum,
    game_type_values,
    int_sum,
    membership,
    position_codes,
    ratio,
    select_columns,
)
from dugout.functions.seasons import coverage_runs, describe_runs, season_keys
from dugout.functions.text import display_name, inning_runs, parse_attendance

__all__ = [
    "DEFAULT",
    "GAME_TYPES",
    "POSITIONS",
    "as_values",
    "coverage_runs",
    "describe_runs",
    "display_name",
    "either_side",
    "flag_sum",
    "game_type_values",
    "inning_runs",
    "int_sum",
    "membership",
    "parse_attendance",
    "position_codes",
    "ratio",
    "season_keys",
    "select_columns",
]
