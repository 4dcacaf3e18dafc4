"""Long filters, release files and reads of what no release can serve."""

from __future__ import annotations

import numpy as np
import pytest
from dugout.functions.seasons import season_keys
from dugout.operators.releases import release_diff, schema_audit
from dugout.sources import  game_level


def test_long_id_lists_keep_the_columns(spark, small_root):
    batting = game_level(spark, small_root)
    ids = [f"none{i:05}" for i in range(2500)]
    few, many = (batting.batting(all_seasons=True, player_id=ids[:n])
                 for n in (10, 2500))
    assert few.columns == many.columns


def test_numpy_seasons_are_seasons():
    assert season_keys(np.arange(2020, 2022, dtype="int16")) == [2020, 2021]
    with pytest.raises(TypeError):
        season_keys([np.bool_(True)])


def test_schema_audit_compares_each_declared_set(spark):
    columns = "columns array<struct<name:string,type:string>>"
    files = spark.createDataFrame([("f", [("a", "int")]), ("f", [("a", "int"), ("b", "int")])], f"path string, {columns}")
    stored = spark.createDataFrame([("f", [("a", "int"), ("b", "int")])], f"path string, {columns}")
    assert [(r.column_name, r.kind) for r in schema_audit(files, stored).collect()] == [("b", "extra")]
