"""Season lines for pitchers and fielders, rosters, lineups and season ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.filters import int_sum, ratio
from dugout.functions.seasons import coverage_runs
from dugout.functions.text import display_name


def pitching_lines(pitching: DataFrame) -> DataFrame:
    """Season pitching lines with innings (outs), earned run average and WHIP."""
    agg = pitching.groupBy("id", "season").agg(
        F.count_distinct("gid").alias("games"),
        int_sum("p_gs").alias("starts"),
        int_sum("p_ipouts").alias("outs"),
        int_sum("p_h").alias("h"),
        int_sum("p_er").alias("er"),
        int_sum("p_w").alias("bb"),
        int_sum("p_k").alias("k"),
        int_sum("p_hr").alias("hr"),
        int_sum("wp").alias("wins"),
        int_sum("lp").alias("losses"),
        int_sum("save").alias("saves"),
    )
    outs = F.col("outs")
    return agg.select("*", ratio(27 * F.col("er"), outs).alias("era"),
                      ratio(3 * (F.col("bb") + F.col("h")), outs).alias("whip"))


def fielding_lines(fielding: DataFrame) -> DataFrame:
    """Season fielding lines per player and position with chances and fielding percentage."""
    agg = fielding.groupBy("id", "season", "d_pos").agg(
        F.count_distinct("gid").alias("games"),
        int_sum("d_gs").alias("starts"),
        int_sum("d_ifouts").alias("outs"),
        int_sum("d_po").alias("po"),
        int_sum("d_a").alias("a"),
        int_sum("d_e").alias("e"),
        int_sum("d_dp").alias("dp"),
    )
    chances = F.col("po") + F.col("a") + F.col("e")
    return agg.select("*", chances.alias("chances"), ratio(F.col("po") + F.col("a"), chances).alias("pct"))


def rosters(all_players: DataFrame, people: DataFrame) -> DataFrame:
    """Each player-team-season row with games, pitcher games and the person's name.

    People are first reduced to one row per retro_id (the smallest player_id),
    so the join keeps exactly one output row per roster row.
    """
    person = (
        people.where(F.col("retro_id").isNotNull())
        .groupBy("retro_id")
        .agg(F.min(F.struct("player_id", "name_first", "name_last")).alias("p"))
    )
    j = all_players.join(person, all_players["id"] == person["retro_id"], "left")
    return j.select(
        "team", "season", "id", "g", "g_p", F.col("p.player_id").alias("player_id"),
        F.when(F.col("p").isNotNull(), display_name(F.col("p.name_first"), F.col("p.name_last"))).alias("name"),
    )


def lineup_sort_key(lineup: F.Column) -> F.Column:
    """Element-wise text order of a lineup with nulls first."""
    return F.transform(lineup, lambda x: F.when(x.isNull(), F.lit("")).otherwise(F.concat(F.lit("1"), x)))


def lineup_usage(team_stats: DataFrame) -> DataFrame:
    """Distinct starting batting orders per team and season, and the most used one."""
    lineup = F.array(*[F.col(f"start_l{i}") for i in range(1, 10)])
    games = team_stats.select("team", "season", "gid", lineup.alias("lineup")).distinct()
    per_lineup = games.groupBy("team", "season", "lineup").agg(F.count_distinct("gid").alias("g"))
    top = per_lineup.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("lineups"),
        F.min(F.struct((-F.col("g")).alias("ng"), lineup_sort_key(F.col("lineup")).alias("k"),
                       F.col("lineup").alias("l"), F.col("g").alias("g"))).alias("top"),
    )
    counts = games.groupBy("team", "season").agg(F.count_distinct("gid").alias("games"))
    return counts.join(top, ["team", "season"]).select(
        "team", "season", "games", "lineups", F.col("top.l").alias("top_lineup"), F.col("top.g").alias("top_games")
    )


def season_ranges(all_players: DataFrame) -> DataFrame:
    """Each player's seasons as compressed runs, with first, last and counts."""
    runs = coverage_runs(all_players, ["id"], "season")
    teams = all_players.groupBy("id").agg(F.count_distinct("team").alias("n_teams"))
    return runs.join(teams, "id").select(
        "id", "coverage", F.col("first").cast("smallint").alias("first_season"),
        F.col("last").cast("smallint").alias("last_season"), F.col("n").cast("bigint").alias("n_seasons"), "n_teams",
    )
