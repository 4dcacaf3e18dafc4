"""People's plays through the stored appearances, and distinct counts through the stored summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dugout.operators import appearances, sketches
from dugout.plans import people
from dugout.session import fresh_output_dir
from dugout.sources import folder_store, scan_table
from oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_a_persons_plays_equal_a_full_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(people.player_play_history(spark, root), duck(root), people.PLAYER_PLAY_HISTORY_SQL)


def test_a_lookup_skips_what_lacks_the_person(spark, mid_root):
    plays = scan_table(folder_store(spark, mid_root), "plays")
    path = fresh_output_dir(spark, "test-appearances")
    appearances.store_appearances(plays.repartition(4), path, row_group_bytes=64 << 10)
    one = plays.where("batter IS NOT NULL").agg(F.min("batter")).first()[0]
    found = appearances.play_history(spark, path, [one, one, "nobody", one + " "])
    assert found.count() > 0 and {r.id for r in found.select("id").distinct().collect()} == {one}
    executed = found._jdf.queryExecution()
    executed.toRdd().count()
    plan = executed.executedPlan().toString()
    assert "PushedFilters: [In(id" in plan or "PushedFilters: [IsNotNull(id)" in plan or "In(id, " in plan
    read = read_rows(executed.executedPlan())
    assert 0 < read < spark.read.parquet(path).count() / 4


def read_rows(plan) -> int:
    """Rows that the scans under ``plan`` handed on after skipping row groups."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return read_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return read_rows(plan.plan())
    if name == "FileSourceScanExec":
        return plan.metrics().apply("numOutputRows").value()
    children = plan.children()
    return sum(read_rows(children.apply(i)) for i in range(children.size()))


def test_distinct_counts_are_close_in_every_range(spark, small_root):
    exact = {r[:2]: r[2:] for r in duck(small_root).execute(people.DISTINCT_PLAYERS_ANY_RANGE_SQL).fetchall()}
    found = people.distinct_players_any_range(spark, small_root).collect()
    assert len(found) == len(exact)
    for r in found:
        seasons, *counts = exact[r.first_season, r.last_season]
        assert r.seasons == seasons
        assert all(abs(e - c) <= 0.02 * c + 1 for e, c in zip((r.batters, r.pitchers, r.games), counts))


def test_a_season_stored_again_replaces_only_its_own_summary(spark):
    plays = spark.createDataFrame([(2001, "a"), (2001, "b"), (2002, "b"), (2004, None)], "season smallint, batter string")
    store = fresh_output_dir(spark, "test-sketches")
    sketches.store_season_sketches(plays, store, {"batters": "batter"})
    sketches.store_season_sketches(plays.where("season = 2001 AND batter = 'b'"), store, {"batters": "batter"})
    found = {tuple(r) for r in sketches.distinct_in_ranges(spark, store, ["batters"]).collect()}
    assert found == {(2001, 2001, 1, 1), (2001, 2002, 2, 1), (2001, 2004, 3, 1), (2002, 2002, 1, 1), (2002, 2004, 2, 1),
                     (2004, 2004, 1, 0)}
