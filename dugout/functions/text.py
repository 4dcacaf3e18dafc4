"""Parsing of free-text figures and names, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_long(c: Column) -> Column:
    """A trimmed string of ASCII digits as bigint; anything else is null.

    Uses ``try_cast`` so that bad text never raises under ANSI mode.
    """
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def parse_attendance(c: Column) -> Column:
    """Attendance figure: trim, drop thousands commas, then digits or unknown (null)."""
    return digits_to_long(F.regexp_replace(F.trim(c), ",", ""))


def inning_runs(c: Column) -> Column:
    """Runs of one line-score inning: trimmed integer text, else 0 (``x``, empty, null)."""
    t = F.trim(c)
    return F.coalesce(F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def display_name(first: Column, last: Column) -> Column:
    """First and last name, each trimmed, joined by one space; null parts left out."""
    joined = F.concat_ws(" ", strip_space(first), strip_space(last))
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(joined)
