"""Operators checked against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from dugout.functions.seasons import coverage_runs
from dugout.operators import approx
from dugout.operators.publish import catalog_store, publish, publish_summary
from dugout.operators.ratings import elo_ratings
from dugout.operators.releases import resolve_latest, resolve_pins, served_files
from dugout.session import fresh_output_dir
from dugout.sources import folder_store, game_level, scan_table
from dugout.sources.catalog import RELEASE_FILES_DDL, RELEASES_DDL, STORED_OBJECTS_DDL


def test_coverage_runs(spark):
    rows = [("a", s) for s in (1998, 1999, 2000, 2002, 2004, 2005, 2005)] + [("b", 2010)]
    out = {r["id"]: (r["coverage"], r["n"]) for r in coverage_runs(
        spark.createDataFrame(rows, "id string, season int"), ["id"], "season").collect()}
    assert out == {"a": ("1998-2000, 2002, 2004, 2005", 6), "b": ("2010", 1)}


def _elo_brute(games, start=1500.0, k=20.0):
    ratings, played, last = {}, Counter(), {}
    for g in sorted(games, key=lambda g: (g[1], g[2], g[0])):
        gid, day, number, vis, home, vr, hr = g
        if vr is None or hr is None:
            continue
        rv, rh = ratings.get(vis, start), ratings.get(home, start)
        e = 1 / (1 + 10 ** ((rv - rh) / 400))
        s = 1.0 if hr > vr else 0.0 if hr < vr else 0.5
        ratings[home], ratings[vis] = rh + k * (s - e), rv - k * (s - e)
        for t in (home, vis):
            played[t] += 1
            last[t] = day
    return {t: (ratings[t], played[t], last[t]) for t in ratings}


def test_elo_matches_brute_force_in_any_chunking(spark):
    d = dt.date(2001, 4, 1)
    games = [
        ("G3", d, 0, "AAA", "BBB", 3, 5), ("G1", d, 1, "CCC", "AAA", 2, 2), ("G2", d, 2, "BBB", "CCC", 7, 1),
        ("G4", d + dt.timedelta(days=1), 0, "AAA", "CCC", 0, 4), ("G5", d + dt.timedelta(days=2), 0, "BBB", "AAA", None, 1),
        ("G6", d + dt.timedelta(days=400), 0, "DDD", "BBB", 9, 2),
    ]
    df = spark.createDataFrame(games, "gid string, date date, number tinyint, visteam string, hometeam string, "
                                      "vruns tinyint, hruns tinyint")
    expect = _elo_brute(games)
    for chunk in (1, 2, 1000):
        got = {r.team: (r.rating, r.games, r.last_date) for r in elo_ratings(df, chunk_games=chunk).collect()}
        assert got.keys() == expect.keys()
        for t in got:
            assert math.isclose(got[t][0], expect[t][0], rel_tol=1e-12)
            assert got[t][1:] == expect[t][1:]
        assert math.isclose(sum(v[0] for v in got.values()), 1500 * len(got))


def test_approx_summaries_within_bounds(spark, mid_root):
    plays = game_level(spark, mid_root).plays(all_seasons=True, game_type=None)
    exact = {r.season: (r.b, r.p) for r in plays.groupBy("season").agg(
        F.count_distinct("batter").alias("b"), F.count_distinct("pitcher").alias("p")).collect()}
    for r in approx.distinct_batters(plays).collect():
        b, p = exact[r.season]
        assert abs(r.batters - b) <= 0.02 * b + 1 and abs(r.pitchers - p) <= 0.02 * p + 1

    games = game_level(spark, mid_root).game_info(game_type=None)
    values = {}
    for r in games.where(F.col("timeofgame").isNotNull()).select("season", "timeofgame").collect():
        values.setdefault(r.season, []).append(r.timeofgame)
    for r in approx.game_length_quantiles(games).collect():
        xs = sorted(values[r.season])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.median), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            # Within 1% in rank, or with few games as near as any rank lies.
            nearest = min(abs(k / n - q) for k in range(1, n + 1))
            assert ranks and min(abs(k / n - q) for k in ranks) <= max(0.01, nearest + 1e-9)

    counts = Counter((r.season, r.event) for r in plays.select("season", "event").collect())
    n_season = Counter(r.season for r in plays.select("season").collect())
    got = {(r.season, r.event): (r.est_count, r.n_plays) for r in approx.frequent_events(plays).collect()}
    for (s, e), c in counts.items():
        if c > 0.011 * n_season[s]:
            assert (s, e) in got
        if c < 0.009 * n_season[s]:
            assert (s, e) not in got
    for (s, e), (est, n) in got.items():
        assert n == n_season[s] and abs(est - counts[(s, e)]) <= 0.001 * n


def test_publish_round_trip_and_reuse(spark, small_root):
    out = fresh_output_dir(spark, "test-publish")
    store = folder_store(spark, small_root)
    tables = {n: scan_table(store, n) for n in ("plays", "game_info")}
    first = publish(spark, tables, out, "gamelevel-2030-01-01")
    summary = {(r.table_name, r.partition): r for r in publish_summary(first).collect()}
    assert all(not r.reused for r in summary.values())
    assert summary[("game_info", None)].rows == tables["game_info"].count()
    # The partitions read back equal the input rows as a multiset.
    back = scan_table(catalog_store(spark, first), "plays")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in tables["plays"].collect())
    # Reordered input has the same fingerprints, so nothing is rewritten.
    reordered = {n: df.orderBy(F.rand(3)) for n, df in tables.items()}
    second = publish(spark, reordered, out, "gamelevel-2030-01-02", previous=first)
    assert all(r.reused for r in publish_summary(second).collect())
    assert {r.path for r in second.collect()} == {r.path for r in first.collect()}
    assert not os.path.exists(f"{out}/gamelevel-2030-01-02".replace("file:", ""))


def _catalog(spark, releases, files, stored):
    return (spark.createDataFrame(releases, RELEASES_DDL), spark.createDataFrame(files, RELEASE_FILES_DDL),
            spark.createDataFrame(stored, STORED_OBJECTS_DDL))


def test_fallback_takes_newest_earlier_usable_release(spark):
    def t(hour):
        return dt.datetime(2025, 5, 27, hour, tzinfo=dt.timezone.utc)

    cols = [("gid", "String")]
    releases = [
        ("s", "s-2025-05-27", "v", 1, t(1), False, "L", "A"),
        ("s", "s-2025-05-27-2", "v", 1, t(2), True, "L", "A"),     # withdrawn
        ("s", "s-2025-05-27-3", "v", 2, t(3), False, "L", "A"),    # unsupported schema
        ("s", "s-2025-05-27-10", "v", 1, t(4), False, "L", "A"),   # the target
        ("s", "s-2025-05-27-11", "v", 1, t(5), False, "L", "A"),   # newer than the target
    ]

    def f(tag, part, path):
        return ("s", tag, "plays", part, path, "aa", "fp", 1, 10, 2001, 2001, "season", ["gid"], cols, t(1))

    files = [f(r[1], p, f"{r[1]}/{p}") for r in releases for p in ("2001", "2002")]
    def good(path):
        return (path, 10, "AA", t(1), cols)

    stored = [good(f"{r[1]}/{p}") for r in releases for p in ("2001", "2002")
              if not (r[1] == "s-2025-05-27-10")]
    stored.append(("s-2025-05-27-10/2002", 10, "bb", t(1), cols))  # corrupt copy in the target
    rel, fil, sto = _catalog(spark, releases, files, stored)
    targets = spark.createDataFrame([("plays", "2001"), ("plays", "2002")], "table_name string, partition string")
    got = {r.partition: (r.served_tag, r.fallback_reason) for r in
           served_files(rel, fil, sto, "s-2025-05-27-10", targets).collect()}
    assert got == {"2001": ("s-2025-05-27", "missing"), "2002": ("s-2025-05-27", "corrupt")}


def test_tag_suffix_order_in_resolution(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    releases = [("s", f"s-2025-01-01{sfx}", "v", 1, t, False, "L", "A") for sfx in ("", "-2", "-10")]
    rel = spark.createDataFrame(releases, RELEASES_DDL)
    assert resolve_latest(rel).first().tag == "s-2025-01-01-10"
    pins = {(r.kind, r.pin): (r.tag, r.status) for r in resolve_pins(rel).collect()}
    assert pins[("date", "2025-01-01")] == ("s-2025-01-01", "ok")
    assert pins[("version", "v")] == ("s-2025-01-01-10", "ok")


def test_staleness_rule(spark):
    now = dt.datetime(2030, 1, 2, 12, 0)
    rows = [(None,), (dt.datetime(2030, 1, 2, 11, 0),), (dt.datetime(2030, 1, 2, 11, 59),)]
    from dugout.operators.releases import is_stale

    df = spark.createDataFrame(rows, "last_checked timestamp")
    got = [r[0] for r in df.select(is_stale(F.col("last_checked"), 3600, now)).collect()]
    assert got == [True, True, False]


def test_retirement_writes_catalog_before_deletion_list(spark):
    from dugout.operators.releases import retire_releases

    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    cols = [("gid", "String")]
    releases = [("s", "s-2025-01-01", "v", 1, t, False, "L", "A"), ("s", "s-2025-02-01", "v", 1, t, False, "L", "A")]

    def f(tag, path):
        return ("s", tag, "plays", None, path, "aa", "fp", 1, 10, None, None, None, ["gid"], cols, t)

    files = [f("s-2025-01-01", "a"), f("s-2025-01-01", "b"), f("s-2025-02-01", "a"), f("s-2025-02-01", "c")]
    stored = [(p, 10, "aa", t, cols) for p in ("a", "b", "c", "z")]
    rel, fil, sto = _catalog(spark, releases, files, stored)
    out = fresh_output_dir(spark, "test-retire")
    delete = {(r.path, r.reason) for r in retire_releases(rel, fil, sto, ["s-2025-01-01"], out).collect()}
    assert delete == {("b", "dropped"), ("z", "orphan")}
    assert {r.tag for r in spark.read.parquet(f"{out}/releases").collect()} == {"s-2025-02-01"}
