"""Season arguments and the compression of season lists into runs."""

from __future__ import annotations

from collections.abc import Iterable
from numbers import Integral
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def season_keys(seasons: Any) -> list[int] | None:
    """Normalise a season argument to distinct integers in request order.

    A scalar or an iterable; ``2024`` equals ``"2024"``; repeats collapse keeping
    the first position. Booleans and fractions are rejected with ``TypeError``.
    ``None`` means no season filter.
    """
    if seasons is None:
        return None
    if isinstance(seasons, (str, bytes, int, float)) or not isinstance(seasons, Iterable):
        seasons = [seasons]
    out: list[int] = []
    for s in seasons:
        if isinstance(s, bool) or isinstance(s, float):
            raise TypeError(f"season {s!r} must be an integer or integer text")
        if isinstance(s, bytes):
            s = s.decode()
        if isinstance(s, str):
            text = s.strip()
            if not text.lstrip("-").isdigit():
                raise ValueError(f"season {s!r} is not a year")
            s = int(text)
        if not isinstance(s, Integral):
            raise TypeError(f"season {s!r} must be an integer or integer text")
        s = int(s)
        if s not in out:
            out.append(s)
    return out


def describe_runs(keys: Iterable[Any]) -> str:
    """Compress season keys into runs, e.g. ``1897-1899, 2001``.

    Runs of three or more print as ``a-b``; a run of two prints ``a, b``. If any
    key is not an integer, no compression applies and keys are joined in text
    order. This is the driver-side counterpart of :func:`coverage_runs`, used in
    error messages.
    """
    texts = sorted({str(k).strip() for k in keys})
    if not all(t.lstrip("-").isdigit() for t in texts):
        return ", ".join(texts)
    nums = sorted({int(t) for t in texts})
    parts: list[str] = []
    i = 0
    while i < len(nums):
        j = i
        while j + 1 < len(nums) and nums[j + 1] == nums[j] + 1:
            j += 1
        if j - i >= 2:
            parts.append(f"{nums[i]}-{nums[j]}")
        else:
            parts.extend(str(n) for n in nums[i : j + 1])
        i = j + 1
    return ", ".join(parts)


def coverage_runs(df: DataFrame, keys: list[str], value: str, out: str = "coverage") -> DataFrame:
    """Gaps-and-islands compression of integer ``value`` per ``keys`` group.

    Distinct values form maximal runs of consecutive integers (``value - rank``
    is constant along a run). A run of three or more prints ``a-b``, two print
    ``a, b`` and one prints ``a``; runs are joined with ``', '`` in ascending
    order. Returns one row per group with ``out``, ``first``, ``last`` and ``n``.
    The work is two aggregations keyed by the group, so no group's values pass
    through a single task beyond that group's own (bounded) distinct values.
    """
    distinct = df.select(*keys, F.col(value).cast("bigint").alias("_v")).where(F.col("_v").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("_v")
    islands = distinct.withColumn("_island", F.col("_v") - F.row_number().over(w))
    runs = islands.groupBy(*keys, "_island").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    text = (
        F.when(F.col("_hi") - F.col("_lo") >= 2, F.concat_ws("-", F.col("_lo").cast("string"), F.col("_hi").cast("string")))
        .when(F.col("_hi") == F.col("_lo") + 1, F.concat_ws(", ", F.col("_lo").cast("string"), F.col("_hi").cast("string")))
        .otherwise(F.col("_lo").cast("string"))
    )
    runs = runs.withColumn("_text", text)
    return runs.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_lo", "_text"))), lambda s: s["_text"]), ", "
        ).alias(out),
        F.min("_lo").alias("first"),
        F.max("_hi").alias("last"),
        F.sum(F.col("_hi") - F.col("_lo") + 1).alias("n"),
    )


def is_integer_text(c: Column) -> Column:
    return F.trim(c).rlike(r"^-?[0-9]+$")
