"""Play-level analytics: game lines rebuilt from plays, matchups, splits and states.

All of these are hash aggregations keyed by small composite keys; Spark
pre-aggregates on the map side, so a hot key (a park holding a tenth of all
plays, a prolific batter) costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.filters import flag_sum, int_sum, ratio
from dugout.functions.rows import distinct_rows

HITS = ("single", "double", "triple", "hr")


def hits_sum() -> F.Column:
    return F.coalesce(flag_sum(*HITS), F.lit(0).cast("bigint"))


def team_game_lines(plays: DataFrame) -> DataFrame:
    """Batting line of every team in every game, from all stored plays."""
    return plays.groupBy("gid", "batteam").agg(
        F.count(F.lit(1)).alias("plays"),
        int_sum("pa").alias("pa"),
        int_sum("ab").alias("ab"),
        hits_sum().alias("h"),
        int_sum("hr").alias("hr"),
        int_sum("walk").alias("bb"),
        int_sum("k").alias("k"),
        int_sum("runs").alias("runs"),
    )


def pitcher_game_lines(plays: DataFrame) -> DataFrame:
    """Each pitcher's line in each game: outs, batters faced, hits, walks, strikeouts, homers, runs."""
    outs = F.coalesce(F.col("outs_post").cast("bigint"), F.lit(0)) - F.coalesce(F.col("outs_pre").cast("bigint"), F.lit(0))
    return plays.groupBy("gid", "pitcher", "pitteam").agg(
        F.coalesce(F.sum(outs), F.lit(0).cast("bigint")).alias("outs"),
        int_sum("pa").alias("bf"),
        hits_sum().alias("h"),
        int_sum("walk").alias("bb"),
        int_sum("k").alias("k"),
        int_sum("hr").alias("hr"),
        int_sum("runs").alias("runs"),
    )


def _pa_results(df: DataFrame, keys: list[str], with_seasons: bool = False) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("pa"),
        hits_sum().alias("h"),
        int_sum("hr").alias("hr"),
        int_sum("k").alias("k"),
        int_sum("walk").alias("bb"),
    ]
    if with_seasons:
        aggs.append(F.count_distinct("season").alias("seasons"))
    return df.where(F.col("pa") == 1).groupBy(*keys).agg(*aggs)


def matchups(plays: DataFrame) -> DataFrame:
    """Results of every batter against every pitcher faced (plate appearances only)."""
    return _pa_results(plays, ["batter", "pitcher"], with_seasons=True)


def platoon_splits(plays: DataFrame) -> DataFrame:
    """Batter results per season split by the pitcher's throwing hand (null hand its own group)."""
    return _pa_results(plays, ["batter", "season", "pithand"])


def count_outcomes(plays: DataFrame) -> DataFrame:
    """Outcome rates of plate appearances by the final ball-strike count."""
    agg = (
        plays.where((F.col("pa") == 1) & F.col("balls").isNotNull() & F.col("strikes").isNotNull())
        .groupBy("balls", "strikes")
        .agg(F.count(F.lit(1)).alias("pa"), hits_sum().alias("hits"), int_sum("k").alias("k"),
             int_sum("walk").alias("bb"))
    )
    pa = F.col("pa")
    return agg.select("*", ratio(F.col("hits"), pa).alias("hit_rate"), ratio(F.col("k"), pa).alias("k_rate"),
                      ratio(F.col("bb"), pa).alias("bb_rate"))


def pitch_counts(plays: DataFrame) -> DataFrame:
    """Pitches per pitcher and season, with pitches per tracked plate appearance."""
    agg = plays.groupBy("pitcher", "season").agg(
        F.sum(F.col("nump").cast("bigint")).alias("pitches"),
        int_sum("pa").alias("pa"),
        int_sum(F.when(F.col("nump").isNotNull(), F.col("pa"))).alias("tracked_pa"),
    )
    return agg.select("*", ratio(F.col("pitches"), F.col("tracked_pa")).alias("per_pa"))


def home_run_leaderboard(plays: DataFrame, k: int = 10) -> DataFrame:
    """Top k batters by home runs (ties by batter id), numbered 1..k."""
    per = plays.groupBy("batter").agg(int_sum("hr").alias("hr"), int_sum("pa").alias("pa"))
    top = per.orderBy(F.desc("hr"), F.asc("batter")).limit(k)
    w = Window.orderBy(F.desc("hr"), F.asc("batter"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "batter", "hr", "pa")


def base_state() -> F.Column:
    """Three-character base state such as ``1_3`` from the runners on base before the play."""
    return F.concat(
        F.when(F.col("br1_pre").isNotNull(), "1").otherwise("_"),
        F.when(F.col("br2_pre").isNotNull(), "2").otherwise("_"),
        F.when(F.col("br3_pre").isNotNull(), "3").otherwise("_"),
    )


def run_expectancy(plays: DataFrame) -> DataFrame:
    """Average runs from each base-out state to the end of the half-inning.

    Identical repeated rows are kept once. Each window is one half-inning
    (``gid, inning, top_bot``), a few dozen plays at most; runs to the end
    are a suffix sum ordered by play number, with plays of equal number
    taken together.
    """
    used = ["gid", "inning", "top_bot", "pn", "outs_pre", "br1_pre", "br2_pre", "br3_pre", "runs"]
    distinct = distinct_rows(plays, used)
    w = (
        Window.partitionBy("gid", "inning", "top_bot")
        .orderBy("pn")
        .rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    states = distinct.select(
        F.col("outs_pre").alias("outs"),
        base_state().alias("bases"),
        F.sum(F.coalesce(F.col("runs").cast("bigint"), F.lit(0))).over(w).alias("to_end"),
    ).where(F.col("outs").isNotNull())
    return states.groupBy("outs", "bases").agg(
        F.count(F.lit(1)).alias("plays"), F.avg("to_end").alias("avg_runs")
    )
