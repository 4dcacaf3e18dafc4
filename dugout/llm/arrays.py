"""Running totals within arrays of any length.

Appending to an array copies it, so a fold that appends once per item takes
quadratic time. Here an array is handled in blocks, and only a block's own
results, or one total per block, are ever appended to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks_of(items: Column) -> Column:
    """``items`` cut into arrays of ``BLOCK`` items; the last may be shorter or empty."""
    numbers = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))
    return F.transform(numbers, lambda b: F.slice(items, b * BLOCK + 1, F.lit(BLOCK)))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of the whole numbers ``values``, those before it merged, starting from 0."""
    zero, none = F.lit(0).cast("long"), F.array().cast("array<bigint>")

    def before(items: Column, first: Column) -> Column:
        step = lambda acc, v: F.struct(merge(acc["at"], v).alias("at"), F.array_append(acc["seen"], acc["at"]).alias("seen"))
        return F.aggregate(items, F.struct(first.alias("at"), none.alias("seen")), step, lambda acc: acc["seen"])

    def whole(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda items: F.aggregate(items, zero, merge))
        return F.flatten(F.zip_with(blocks, before(totals, zero), before))

    return bound(values.cast("array<bigint>"), lambda v: bound(blocks_of(v), whole))
