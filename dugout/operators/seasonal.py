"""Operators over the season-level tables: franchise histories, payroll and careers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.text import strip_space


def _total(column: str) -> Column:
    return F.coalesce(F.sum(F.col(column).cast("bigint")), F.lit(0).cast("bigint"))


def _win_share(w: Column, l: Column) -> Column:
    return F.when(w + l != 0, w.cast("double") / (w + l))


def franchise_records(teams: DataFrame) -> DataFrame:
    """One row per franchise: its latest name, years, record, league titles, championships and home parks."""
    latest = F.max_by(F.struct(strip_space(F.col("name")).alias("name")), F.struct("year_id", "team_id"))
    found = teams.where(F.col("franch_id").isNotNull()).groupBy("franch_id").agg(
        latest.alias("latest"), F.min("year_id").alias("first_year"), F.max("year_id").alias("last_year"),
        F.count_distinct("year_id").alias("seasons"), _total("w").alias("w"), _total("l").alias("l"),
        F.count(F.when(F.col("lg_win") == "Y", 1)).alias("pennants"),
        F.count(F.when(F.col("ws_win") == "Y", 1)).alias("titles"),
        F.count_distinct("park").alias("parks"),
    )
    return found.select("franch_id", "latest.name", "first_year", "last_year", "seasons", "w", "l",
                        _win_share(F.col("w"), F.col("l")).alias("win_pct"), "pennants", "titles", "parks")


def team_payrolls(teams: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each team season's payroll, its cost per win, and its ratio to the season's mean payroll."""
    paid = salaries.groupBy("year_id", "team_id").agg(
        F.sum(F.col("salary").cast("bigint")).alias("payroll"), F.count("salary").alias("players"))
    team = teams.select("year_id", "team_id", "w", "l").join(paid, ["year_id", "team_id"], "left")
    # One row a season.
    mean = team.groupBy("year_id").agg(F.avg("payroll").alias("mean"))
    w, payroll = F.col("w").cast("bigint"), F.col("payroll")
    return team.join(mean, "year_id").select(
        "year_id", "team_id", "payroll", F.coalesce("players", F.lit(0).cast("bigint")).alias("players"), "w",
        _win_share(w, F.col("l").cast("bigint")).alias("win_pct"),
        F.when(w != 0, payroll.cast("double") / w).alias("cost_per_win"),
        F.when(F.col("mean") != 0, payroll / F.col("mean")).alias("payroll_ratio"),
    )


def career_cards(people: DataFrame, batting: DataFrame, salaries: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per person: name, years, teams, championships, games, home runs and pay."""
    none = F.lit(None).cast("int")
    seasons = batting.select("player_id", "year_id", "team_id", "g", "hr", none.alias("salary")).unionByName(
        salaries.select("player_id", "year_id", "team_id", none.alias("g"), none.alias("hr"), "salary")
    ).groupBy("player_id", "year_id", "team_id").agg(*[_total(c).alias(c) for c in ("g", "hr", "salary")])
    champions = teams.where(F.col("ws_win") == "Y").select("year_id", "team_id").distinct().withColumn("won", F.lit(1))
    careers = seasons.join(champions, ["year_id", "team_id"], "left").groupBy("player_id").agg(
        F.min("year_id").alias("first_year"), F.max("year_id").alias("last_year"),
        F.count_distinct("team_id").alias("teams"), F.count("won").alias("titles"),
        F.sum("g").alias("games"), F.sum("hr").alias("hr"), F.sum("salary").alias("pay"),
    )
    name = F.concat_ws(" ", *[F.nullif(strip_space(F.col(c)), F.lit("")) for c in ("name_first", "name_last")])
    counts = ("teams", "titles", "games", "hr", "pay")
    return people.select("player_id", F.nullif(name, F.lit("")).alias("name")).join(careers, "player_id", "left").select(
        "player_id", "name", "first_year", "last_year",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])


__all__ = ["career_cards", "franchise_records", "team_payrolls"]
