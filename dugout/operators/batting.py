"""Batting totals, rate lines, leaderboards, streaks and the cross-source join.

Operators take DataFrames already read (and default-filtered) by the readers,
and return DataFrames. Aggregations pre-aggregate before any join so that the
join carries one row per player, not one per player-game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.filters import int_sum, ratio
from dugout.functions.rows import distinct_rows

# Counters reported by player_season_total, in report order.
SEASON_TOTAL_COUNTERS = ("b_pa", "b_ab", "b_r", "b_h", "b_d", "b_t", "b_hr", "b_rbi", "b_w", "b_k", "b_sb")

# Batting counters b_pa through b_roe, in declared order.
BATTING_COUNTERS = (
    "b_pa", "b_ab", "b_r", "b_h", "b_d", "b_t", "b_hr", "b_rbi", "b_sh", "b_sf", "b_hbp", "b_w", "b_iw",
    "b_k", "b_sb", "b_cs", "b_gdp", "b_xi", "b_roe",
)


def counter_totals(batting: DataFrame, counters=SEASON_TOTAL_COUNTERS) -> DataFrame:
    """One row per counter with its total over the given rows (0 over no rows)."""
    totals = batting.agg(*[int_sum(c).alias(c) for c in counters])
    stack = ", ".join(f"'{c}', `{c}`" for c in counters)
    return totals.select(F.expr(f"stack({len(counters)}, {stack}) AS (counter, total)"))


def player_totals(batting: DataFrame) -> DataFrame:
    """One total per player: distinct games and summed counters."""
    return batting.groupBy("id").agg(
        F.count_distinct("gid").alias("games"),
        int_sum("b_pa").alias("pa"),
        int_sum("b_ab").alias("ab"),
        int_sum("b_h").alias("h"),
        int_sum("b_hr").alias("hr"),
        int_sum("b_rbi").alias("rbi"),
        int_sum("b_w").alias("bb"),
        int_sum("b_k").alias("k"),
        int_sum("b_sb").alias("sb"),
    )


def season_league_totals(batting: DataFrame) -> DataFrame:
    """League totals per season: distinct games and players, summed counters."""
    return batting.groupBy("season").agg(
        F.count_distinct("gid").alias("games"),
        F.count_distinct("id").alias("players"),
        int_sum("b_pa").alias("pa"),
        int_sum("b_h").alias("h"),
        int_sum("b_hr").alias("hr"),
        int_sum("b_w").alias("bb"),
        int_sum("b_k").alias("k"),
    )


def career_totals(season_batting: DataFrame) -> DataFrame:
    """Career totals per player over all seasons and stints of season-level batting."""
    return season_batting.groupBy("player_id").agg(
        F.count_distinct("year_id").alias("seasons"),
        F.count(F.lit(1)).alias("stints"),
        F.min("year_id").alias("first_year"),
        F.max("year_id").alias("last_year"),
        *[int_sum(c).alias(c) for c in ("g", "ab", "h", "hr", "rbi", "sb", "bb", "so")],
    )


def rate_lines(batting: DataFrame) -> DataFrame:
    """Season lines per player with average, on-base and slugging rates."""
    sums = batting.groupBy("id", "season").agg(
        int_sum("b_pa").alias("pa"),
        int_sum("b_ab").alias("ab"),
        int_sum("b_h").alias("h"),
        int_sum("b_d").alias("d"),
        int_sum("b_t").alias("t"),
        int_sum("b_hr").alias("hr"),
        int_sum("b_w").alias("bb"),
        int_sum("b_hbp").alias("hbp"),
        int_sum("b_sf").alias("sf"),
    )
    h, ab, bb, hbp, sf = (F.col(c) for c in ("h", "ab", "bb", "hbp", "sf"))
    tb = h + F.col("d") + 2 * F.col("t") + 3 * F.col("hr")
    return sums.select(
        "*",
        ratio(h, ab).alias("avg"),
        ratio(h + bb + hbp, ab + bb + hbp + sf).alias("obp"),
        ratio(tb, ab).alias("slg"),
    )


def home_run_leaders(batting: DataFrame, people: DataFrame, k: int = 10) -> DataFrame:
    """The k players with most home runs, with names, through the cross-source id.

    Batting rows are first summed per game-level id, so the join to people
    carries one row per id. A retro_id held by several people credits each of
    them. Ties are broken by player_id; ``rank`` is 1..k.
    """
    per_id = batting.groupBy("id").agg(int_sum("b_hr").alias("hr"))
    joined = per_id.join(
        people.select("player_id", "retro_id", "name_first", "name_last"),
        per_id["id"] == people["retro_id"],
        "inner",
    )
    per_player = joined.groupBy("player_id").agg(
        F.sum("hr").alias("hr"), F.first("name_first").alias("name_first"), F.first("name_last").alias("name_last")
    )
    top = per_player.orderBy(F.desc("hr"), F.asc("player_id")).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("hr"), F.asc("player_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "player_id", "name_first", "name_last", "hr"
    )


def crosswalk(batting: DataFrame, people: DataFrame) -> DataFrame:
    """Batting rows with season-source ``player_id`` and names attached.

    Inner equi-join on ``id = retro_id``; unmatched ids and people without a
    retro_id drop out. The planner broadcasts people when its size is below
    the broadcast threshold and otherwise shuffles both sides on the id.
    """
    p = people.select(
        F.col("retro_id").alias("_rid"), "player_id", "name_first", "name_last"
    ).where(F.col("_rid").isNotNull())
    return batting.join(p, batting["id"] == p["_rid"], "inner").drop("_rid")


def hitting_streaks(batting: DataFrame) -> DataFrame:
    """Longest run of consecutive games with a hit per player and season.

    Identical repeated rows count once; games are ordered by date, number and
    gid. Each window is one player-season, a bounded group.
    """
    used = ["id", "season", "gid", "date", "number", "b_h"]
    games = (
        distinct_rows(batting, used)
        .groupBy("id", "season", "gid")
        .agg(F.min("date").alias("date"), F.min("number").alias("number"), int_sum("b_h").alias("hits"))
    )
    w = Window.partitionBy("id", "season").orderBy("date", "number", "gid")
    marked = games.withColumn("_miss", F.sum(F.when(F.col("hits") > 0, 0).otherwise(1)).over(w))
    runs = (
        marked.where(F.col("hits") > 0)
        .groupBy("id", "season", "_miss")
        .agg(F.count(F.lit(1)).alias("len"), F.min(F.struct("date", "number", "gid")).alias("s"),
             F.max(F.struct("date", "number", "gid")).alias("e"))
    )
    best = runs.groupBy("id", "season").agg(
        F.max("len").alias("longest"),
        F.min_by(F.struct(F.col("s.date").alias("start"), F.col("e.date").alias("end")),
                 F.struct((-F.col("len")).alias("l"), F.col("s").alias("s"))).alias("run"),
    )
    counts = games.groupBy("id", "season").agg(F.count(F.lit(1)).alias("games"))
    return counts.join(best, ["id", "season"], "left").select(
        "id",
        "season",
        "games",
        F.coalesce(F.col("longest"), F.lit(0)).cast("bigint").alias("longest"),
        F.col("run.start").alias("start_date"),
        F.col("run.end").alias("end_date"),
    )


def home_run_race(batting: DataFrame) -> DataFrame:
    """Running home-run totals per player and date, ranked within the season.

    ``rank`` is the dense rank of a player's running total among every player
    with a row on or before that date, each at their latest total. Each
    player's running total is carried over the days until their next game
    (bounded by the season's calendar), and ranks are taken per season and
    date, so no window holds more than one day's players.
    """
    daily = batting.groupBy("id", "season", "date").agg(int_sum("b_hr").alias("hr"))
    w = Window.partitionBy("id", "season").orderBy("date")
    seq = daily.select(
        "*",
        F.sum("hr").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum_hr"),
        F.lead("date").over(w).alias("_next"),
    )
    # One row per season and game date: bounded by the calendar.
    event_days = daily.select("season", F.col("date").alias("as_of")).distinct()
    season_end = event_days.groupBy("season").agg(F.max("as_of").alias("_end"))
    carried = seq.join(F.broadcast(season_end), "season").select(
        "id", "season", "date", "hr", "cum_hr",
        F.explode(F.sequence(F.col("date"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_end")))).alias("as_of"),
    )
    carried = carried.join(F.broadcast(event_days), ["season", "as_of"], "left_semi")
    ranked = carried.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("season", "as_of").orderBy(F.desc("cum_hr"))).cast("int")
    )
    return ranked.where(F.col("as_of") == F.col("date")).select("id", "season", "date", "hr", "cum_hr", "rank")


def official_view(batting: DataFrame) -> DataFrame:
    """One line per player, game and team: the official row where one exists, else the value row."""
    rows = batting.where(F.col("stattype").isin("value", "official"))
    keep = [*BATTING_COUNTERS, "date", "gametype", "season"]
    chosen = rows.groupBy("gid", "id", "team").agg(
        F.min_by(F.struct(F.col("stattype").alias("source"), *keep),
                 F.when(F.col("stattype") == "official", 0).otherwise(1)).alias("r")
    )
    return chosen.select("gid", "id", "team", "r.source", *[f"r.{c}" for c in BATTING_COUNTERS], "r.date",
                         "r.gametype", "r.season")


def team_season_totals(batting: DataFrame) -> DataFrame:
    """Batting totals per team and season from box rows: games, players and summed counters."""
    return batting.groupBy("team", "season").agg(
        F.count_distinct("gid").alias("games"),
        F.count_distinct("id").alias("players"),
        *[int_sum(c).alias(n) for c, n in (("b_pa", "pa"), ("b_ab", "ab"), ("b_r", "r"), ("b_h", "h"), ("b_d", "d"),
                                           ("b_t", "t"), ("b_hr", "hr"), ("b_rbi", "rbi"), ("b_w", "bb"),
                                           ("b_k", "k"), ("b_sb", "sb"))],
    )


GAME_LOG_COUNTERS = (("b_pa", "pa"), ("b_ab", "ab"), ("b_h", "h"), ("b_hr", "hr"), ("b_rbi", "rbi"), ("b_w", "bb"),
                     ("b_k", "k"))


def game_log(batting: DataFrame) -> DataFrame:
    """Game-by-game lines per player with running season totals, in date, number, gid order.

    Rows of one game are summed first (a player listed for two teams in a
    game, or several lines), so each game is one row; each window is one
    player-season, bounded by the games of a season.
    """
    games = batting.groupBy("id", "season", "gid").agg(
        F.min("date").alias("date"), F.min("number").alias("number"),
        *[int_sum(c).alias(n) for c, n in GAME_LOG_COUNTERS],
    )
    w = Window.partitionBy("id", "season").orderBy("date", "number", "gid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return games.select(
        "id", "season", "gid", "date", *[n for _, n in GAME_LOG_COUNTERS],
        F.row_number().over(Window.partitionBy("id", "season").orderBy("date", "number", "gid")).cast("bigint")
        .alias("game"),
        *[F.sum(n).over(w).alias(f"season_{n}") for _, n in GAME_LOG_COUNTERS],
    )
