"""Game-level analytics from ``game_info``: standings, series, parks, umpires,
attendance, game lengths, game types and team ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.filters import int_sum, ratio
from dugout.functions.text import parse_attendance


def team_sides(games: DataFrame) -> DataFrame:
    """Each game twice: once for the visitor and once for the home side."""
    sides = F.array(
        F.struct(F.col("visteam").alias("team"), F.col("vruns").alias("rf"), F.col("hruns").alias("ra")),
        F.struct(F.col("hometeam").alias("team"), F.col("hruns").alias("rf"), F.col("vruns").alias("ra")),
    )
    return games.select("gid", "season", "date", F.inline(sides))


def standings(games: DataFrame) -> DataFrame:
    """Won-lost records, runs scored and allowed per team and season."""
    s = team_sides(games)
    rf, ra = F.col("rf"), F.col("ra")
    agg = s.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(rf > ra, 1)).alias("wins"),
        F.count(F.when(rf < ra, 1)).alias("losses"),
        F.count(F.when(rf == ra, 1)).alias("ties"),
        int_sum("rf").alias("runs_scored"),
        int_sum("ra").alias("runs_allowed"),
    )
    return agg.select("*", ratio(F.col("wins"), F.col("wins") + F.col("losses")).alias("win_pct"))


def head_to_head(games: DataFrame) -> DataFrame:
    """Season series between every pair of teams; ``team_a`` sorts before ``team_b``."""
    a_home = F.col("hometeam") < F.col("visteam")
    a_runs = F.when(a_home, F.col("hruns")).otherwise(F.col("vruns"))
    b_runs = F.when(a_home, F.col("vruns")).otherwise(F.col("hruns"))
    g = games.select(
        F.least("visteam", "hometeam").alias("team_a"),
        F.greatest("visteam", "hometeam").alias("team_b"),
        "season",
        a_runs.alias("ar"),
        b_runs.alias("br"),
    )
    ar, br = F.col("ar"), F.col("br")
    return g.groupBy("team_a", "team_b", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(ar > br, 1)).alias("a_wins"),
        F.count(F.when(ar < br, 1)).alias("b_wins"),
        F.count(F.when(ar == br, 1)).alias("ties"),
        int_sum("ar").alias("a_runs"),
        int_sum("br").alias("b_runs"),
    )


def park_factors(games: DataFrame) -> DataFrame:
    """Runs per game at each park and season relative to the season's league rate."""
    g = games.where(F.col("vruns").isNotNull() & F.col("hruns").isNotNull()).select(
        "site", "season", (F.col("vruns").cast("bigint") + F.col("hruns").cast("bigint")).alias("r")
    )
    parks = g.groupBy("site", "season").agg(F.count(F.lit(1)).alias("games"), F.sum("r").alias("runs"))
    # One row per season: bounded by the number of seasons.
    league = parks.groupBy("season").agg(
        ratio(F.sum("runs"), F.sum("games")).alias("league_runs_per_game")
    )
    out = parks.join(F.broadcast(league), "season")
    rpg = ratio(F.col("runs"), F.col("games"))
    return out.select(
        "site", "season", "games", "runs", rpg.alias("runs_per_game"), "league_runs_per_game",
        ratio(rpg, F.col("league_runs_per_game")).alias("factor"),
    )


UMPIRE_COLUMNS = ("umphome", "ump1b", "ump2b", "ump3b", "umplf", "umprf")


def umpire_workload(games: DataFrame) -> DataFrame:
    """Games per umpire and season, split between home plate and the bases."""
    crew = F.array(*[F.struct(F.lit(c == "umphome").alias("plate"), F.col(c).alias("umpire")) for c in UMPIRE_COLUMNS])
    u = games.select("gid", "season", F.inline(crew)).where(F.col("umpire").isNotNull())
    return u.groupBy("umpire", "season").agg(
        F.count_distinct("gid").alias("games"),
        F.count_distinct(F.when(F.col("plate"), F.col("gid"))).alias("plate"),
        F.count_distinct(F.when(~F.col("plate"), F.col("gid"))).alias("bases"),
    )


def attendance(games: DataFrame) -> DataFrame:
    """Home attendance per team and season from the free-text attendance figures."""
    g = games.select("hometeam", "season", parse_attendance(F.col("attendance")).alias("a"))
    agg = g.groupBy("hometeam", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count("a").alias("known"), int_sum("a").alias("total")
    )
    return agg.select("*", ratio(F.col("total"), F.col("known")).alias("average"))


def game_lengths(games: DataFrame) -> DataFrame:
    """Duration summary per season and game type (null game type its own group)."""
    t = F.col("timeofgame")
    return games.groupBy("season", "gametype").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(t).alias("timed"),
        F.avg(t.cast("double")).alias("avg_minutes"),
        F.min(t).cast("int").alias("min_minutes"),
        F.max(t).cast("int").alias("max_minutes"),
        F.count(F.when(F.col("innings") > 9, 1)).alias("extra_innings"),
    )


def game_types(games: DataFrame) -> DataFrame:
    """Distinct games per season and game type; unknown types form their own group."""
    return games.groupBy("season", "gametype").agg(F.count_distinct("gid").alias("games"))
