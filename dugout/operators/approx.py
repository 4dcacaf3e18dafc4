"""Fast approximate summaries for dashboards: distinct counts, quantiles, frequent events.

All aggregate into small partial states (sketches, or counts per value) that
are merged on the reduce side, so a season holding a large share of all rows
costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; the error stays
# well inside 2% of the exact count.
DISTINCT_RSD = 0.005


def distinct_batters(plays: DataFrame) -> DataFrame:
    """Approximate distinct batters and pitchers per season (HyperLogLog++)."""
    return plays.groupBy("season").agg(
        F.approx_count_distinct("batter", DISTINCT_RSD).alias("batters"),
        F.approx_count_distinct("pitcher", DISTINCT_RSD).alias("pitchers"),
    )


def game_length_quantiles(games: DataFrame) -> DataFrame:
    """Median and 90th percentile of recorded game minutes per season: the value whose rank lies nearest.

    Games are counted per minute value first, so what is ordered is bounded by the length of a game.
    """
    minutes = games.where(F.col("timeofgame").isNotNull()).groupBy(
        "season", F.col("timeofgame").cast("int").alias("minutes")).agg(F.count(F.lit(1)).alias("games"))
    ranked = minutes.select(
        "season", "minutes", "games", F.expr("sum(games) OVER (PARTITION BY season ORDER BY minutes)").alias("last"),
        F.expr("sum(games) OVER (PARTITION BY season)").alias("n"))
    off = lambda q: F.greatest(F.lit(0.0), (F.col("last") - F.col("games") + 1) / F.col("n") - q, q - F.col("last") / F.col("n"))
    nearest = lambda q: F.min_by("minutes", F.struct(off(q), "minutes"))
    return ranked.groupBy("season").agg(F.sum("games").alias("n"), nearest(0.5).alias("median"), nearest(0.9).alias("p90"))


def frequent_events(plays: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Events making up at least ``threshold`` of a season's plays, with their counts.

    Counts come from a map-side-combined aggregation per season and event,
    so they are exact (well within the allowed error), and the threshold is
    applied against the exact number of plays of the season.
    """
    per_event = plays.groupBy("season", "event").agg(F.count(F.lit(1)).alias("est_count"))
    # One row per season: bounded by the number of seasons.
    per_season = plays.groupBy("season").agg(F.count(F.lit(1)).alias("n_plays"))
    j = per_event.join(F.broadcast(per_season), "season")
    return j.where(F.col("est_count") >= F.lit(threshold) * F.col("n_plays")).select(
        "season", "event", "est_count", "n_plays"
    )
