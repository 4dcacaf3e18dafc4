"""Filter rules shared by every reader.

Membership follows one rule everywhere: ``None`` means no filter, a scalar
(including a string or bytes) is one value, any other iterable is a set of
values, and an empty iterable keeps no rows. Text compares exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

# The nine game types a game-type filter accepts.
GAME_TYPES = (
    "regular",
    "worldseries",
    "lcs",
    "divisionseries",
    "wildcard",
    "allstar",
    "exhibition",
    "playoff",
    "championship",
)

# Fielding position names and their scoring numbers.
POSITIONS = {"P": 1, "C": 2, "1B": 3, "2B": 4, "3B": 5, "SS": 6, "LF": 7, "CF": 8, "RF": 9}


class _Default:
    """Marker for an argument the caller left out (distinct from ``None``)."""

    def __repr__(self) -> str:
        return "DEFAULT"


DEFAULT = _Default()


def as_values(values: Any) -> list | None:
    """Normalise a membership argument to a list, or ``None`` for no filter."""
    if values is None:
        return None
    if isinstance(values, (str, bytes)) or not isinstance(values, Iterable):
        return [values]
    if isinstance(values, Mapping):
        return list(values.keys())
    return list(values)


def _coerce(values: list, dtype: DataType | None) -> list:
    if isinstance(dtype, StringType):
        return [v if isinstance(v, str) else str(v) for v in values]
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        out = []
        for v in values:
            if isinstance(v, bool):
                raise TypeError(f"boolean {v!r} is not a valid value for an integer column")
            out.append(int(v))
        return out
    return values


def isin(column: str, values: list, dtype: DataType | None = None) -> Column:
    """``column IN values`` with values converted to the column's type; [] is false."""
    if not values:
        return F.lit(False)
    return F.col(column).isin(_coerce(values, dtype))


def column_type(df: DataFrame, name: str) -> DataType | None:
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    return None


def membership(df: DataFrame, column: str, values: Any) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values`` (``None``: all rows)."""
    vals = as_values(values)
    if vals is None:
        return df
    return df.where(isin(column, vals, column_type(df, column)))


def either_side(df: DataFrame, columns: tuple[str, str], values: Any) -> DataFrame:
    """Keep a row once if either of two columns is one of ``values``."""
    vals = as_values(values)
    if vals is None:
        return df
    a, b = columns
    cond = isin(a, vals, column_type(df, a)) | isin(b, vals, column_type(df, b))
    return df.where(cond)


def game_type_values(game_type: Any, game_id: Any) -> list | None:
    """Resolve the game-type argument to a list of types, or ``None`` for no filter.

    Left out, it means ``regular``, unless a game id is given, when it means no
    filter. ``None`` means no filter. An explicit value always applies and must
    be one of the nine known game types.
    """
    if game_type is DEFAULT:
        return None if game_id is not None else ["regular"]
    vals = as_values(game_type)
    if vals is None:
        return None
    bad = [v for v in vals if v not in GAME_TYPES]
    if bad:
        raise ValueError(f"unknown game type(s) {bad!r}; valid game types: {', '.join(GAME_TYPES)}")
    return vals


def position_codes(position: Any) -> list[int] | None:
    """Position names (case-insensitive) or numbers, mixed, to scoring numbers."""
    vals = as_values(position)
    if vals is None:
        return None
    codes = []
    for v in vals:
        if isinstance(v, bool):
            raise ValueError(f"unknown position {v!r}; valid: {', '.join(POSITIONS)} or 1-9")
        if isinstance(v, int):
            codes.append(v)
            continue
        if isinstance(v, str) and v.upper() in POSITIONS:
            codes.append(POSITIONS[v.upper()])
            continue
        raise ValueError(f"unknown position {v!r}; valid: {', '.join(POSITIONS)} or 1-9")
    return codes


def select_columns(df: DataFrame, columns: Any) -> DataFrame:
    """Keep the named columns in the given order; ``None`` keeps all.

    Names are checked case-sensitively against the table's columns, and a bare
    string is rejected so that ``columns="gid"`` is not read as five names.
    """
    if columns is None:
        return df
    if isinstance(columns, (str, bytes)):
        raise ValueError("columns must be a list of names, not a single string")
    names = list(columns)
    known = df.columns
    unknown = [c for c in names if c not in known]
    if unknown:
        raise ValueError(f"unknown column(s) {unknown!r}; valid columns: {', '.join(known)}")
    return df.select(*[F.col(f"`{c}`") for c in names])


def int_sum(column: str | Column) -> Column:
    """``sum`` widened to bigint, 0 over no rows or all nulls."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(c.cast("bigint")), F.lit(0).cast("bigint"))


def flag_sum(*columns: str) -> Column:
    """Sum of several small counters, each widened first (null counts 0)."""
    total = None
    for name in columns:
        term = F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint"))
        total = term if total is None else total + term
    return F.sum(total)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
