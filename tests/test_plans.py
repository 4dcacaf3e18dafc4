"""Plan properties: season pruning opens only the requested files, filters reach the scan, small joins broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from dugout.operators.batting import crosswalk
from dugout.operators.publish import catalog_store, publish
from dugout.session import fresh_output_dir
from dugout.sources import GameLevel, folder_store, game_level, scan_table, season_level


def test_season_map_opens_only_requested_files(spark, small_root):
    out = fresh_output_dir(spark, "test-prune")
    plays = scan_table(folder_store(spark, small_root), "plays")
    catalog = publish(spark, {"plays": plays}, out, "gamelevel-2030-01-01")
    seasons = sorted(r.partition for r in catalog.select("partition").distinct().collect())
    wanted = seasons[:2]
    df = GameLevel(catalog_store(spark, catalog)).plays([int(s) for s in wanted], game_type=None)
    def norm(uri):
        return "/" + uri.split(":", 1)[-1].lstrip("/")

    opened = {norm(p) for p in df.inputFiles()}
    expected = {norm(r.path) for r in catalog.where(F.col("partition").isin(wanted)).collect()}
    assert opened == expected
    assert df.count() == plays.where(F.col("season").isin([int(s) for s in wanted])).count()


def test_default_filters_are_pushed_to_parquet(spark, small_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = game_level(spark, small_root).batting(all_seasons=True, team="NYA")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(gametype,regular)" in plan and "EqualTo(stattype,value)" in plan
    assert "EqualTo(team,NYA)" in plan


def test_person_join_broadcasts_the_small_side(spark, small_root):
    bat = game_level(spark, small_root).batting(all_seasons=True)
    plan = crosswalk(bat, season_level(spark, small_root).people())._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
