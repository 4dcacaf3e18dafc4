"""Distinct counts over any range of seasons, from one stored summary per season."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import fresh_run_name

#: The standard error of a count is about 0.5 %.
SKETCH_BITS = 15


def store_season_sketches(plays: DataFrame, store: str, counted: dict[str, str]) -> None:
    """Add to ``store`` a sketch of each season in ``plays`` for every column in ``counted`` (name -> column).

    A season that is stored again replaces its earlier summary, and no other is touched.
    """
    sketches = [F.hll_sketch_agg(F.col(column), SKETCH_BITS).alias(name) for name, column in counted.items()]
    summaries = plays.groupBy("season").agg(*sketches).withColumn("stored_at", F.lit(time.time_ns()))
    summaries.write.mode("errorifexists").parquet(f"{store}/{fresh_run_name()}")


def distinct_in_ranges(spark: SparkSession, store: str, names: list[str]) -> DataFrame:
    """For each two stored seasons, in order, the seasons from one to the other and their estimated distinct counts."""
    stored = spark.read.parquet(f"{store}/*").groupBy("season").agg(
        F.max_by(F.struct(*names), "stored_at").alias("newest")).select("season", "newest.*").where("season IS NOT NULL")
    # Bounded: one small number a season.
    seasons = sorted(r[0] for r in stored.select("season").collect())
    every = F.array(*[F.lit(s) for s in seasons]).cast("array<smallint>")
    covering = stored.select("*", F.explode(F.filter(every, lambda s: s <= F.col("season"))).alias("first_season")).select(
        "*", F.explode(F.filter(every, lambda s: s >= F.col("season"))).alias("last_season"))
    return covering.groupBy("first_season", "last_season").agg(
        F.count("*").alias("seasons"), *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in names])
