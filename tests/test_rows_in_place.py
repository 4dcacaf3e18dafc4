"""Wide rows are judged, stored and published where they are read; only those that share a key are brought together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dugout.operators import appearances, publish
from dugout.session import fresh_output_dir
from dugout.sources import GAME_LEVEL

ROWS = 400


def plays(spark):
    """Plays whose season says which of four tasks reads them."""
    base = dict(inning=1, batter="b", pitcher="p", f2="c", f3="b", br1_pre="r", br2_pre="p", event="S8", gametype="regular",
                pa=1, ab=1, outs_pre=0, outs_post=0)
    schema = GAME_LEVEL["plays"].schema
    values = {f.name: F.lit(base.get(f.name)) for f in schema.fields}
    values |= {"gid": F.concat(F.lit("G"), F.col("id") % 7), "pn": F.col("id"), "season": 2001 + F.spark_partition_id()}
    return spark.range(0, ROWS, 1, 4).select(*[values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def test_each_task_publishes_the_rows_it_reads(spark):
    out = fresh_output_dir(spark, "test-in-place")
    tables = {"plays": plays(spark).withColumn("pn", F.spark_partition_id().cast("smallint")).withColumn(
        "season", F.lit(2001).cast("smallint"))}
    first = publish.publish(spark, tables, out, "gamelevel-2030-01-01")
    assert first.count() == 4 and first.agg(F.sum("rows")).first()[0] == ROWS
    for row in first.collect():
        assert spark.read.parquet(row.path).select("pn").distinct().count() == 1


def test_a_republished_season_is_read_once(spark):
    out = fresh_output_dir(spark, "test-once")
    base = publish.publish(spark, {"plays": plays(spark)}, out, "gamelevel-2030-01-01")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(event):
        read.add(1)
        return event

    batch = plays(spark).where("season = 2002").withColumn("event", counted.asNondeterministic()("event"))
    after = publish.replace_season(spark, base, "plays", 2002, batch, out, "gamelevel-2030-01-02")
    assert read.value == ROWS // 4
    assert after.agg(F.sum("rows")).first()[0] == ROWS


def test_roles_of_a_play_travel_as_one_number(spark):
    found = appearances.appearances(plays(spark).limit(1))
    assert dict(found.dtypes)["roles"] == "int"
    path = fresh_output_dir(spark, "test-roles")
    appearances.store_appearances(plays(spark).limit(1), path)
    roles = {r.id: r.roles for r in appearances.play_history(spark, path, ["b", "p", "c", "r"]).collect()}
    assert roles == {"b": ["batter", "fielder"], "p": ["pitcher", "runner"], "c": ["fielder"], "r": ["runner"]}
