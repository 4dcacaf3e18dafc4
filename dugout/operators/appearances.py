"""Everyone who took part in each play, stored so that one person's plays are found without reading the rest."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The columns of ``plays`` that name a person in each role; roles ascend.
ROLES = {"batter": ["batter"], "fielder": [f"f{position}" for position in range(2, 10)], "pitcher": ["pitcher"],
         "runner": ["br1_pre", "br2_pre", "br3_pre"]}
PLAY = ["gid", "pn", "season", "date", "inning", "event"]


def appearances(plays: DataFrame) -> DataFrame:
    """One row per play and person in it: ``id``, the play, and the person's ``roles`` as bits in the order of ROLES."""
    people = plays.select(*PLAY, *[c for columns in ROLES.values() for c in columns]).select(
        "*", F.explode(F.array_distinct(F.array_compact(F.array(*[c for columns in ROLES.values() for c in columns])))).alias("id"))
    has = lambda columns: reduce(or_, [F.col(c).eqNullSafe(F.col("id")) for c in columns])
    bits = [F.when(has(columns), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, columns in enumerate(ROLES.values())]
    return people.select("id", *PLAY, reduce(add, bits).alias("roles"))


def store_appearances(plays: DataFrame, path: str, row_group_bytes: int = 8 << 20) -> None:
    """Write the appearances of ``plays`` to a new folder, each file ordered by person.

    Row groups then hold few people each. Their smallest and greatest id, and a
    Bloom filter, tell a reader which ones it can skip.
    """
    names = F.array_compact(F.array(*[F.when(F.col("roles").bitwiseAND(1 << bit) > 0, F.lit(role))
                                      for bit, role in enumerate(ROLES)]))
    (appearances(plays).repartition("id").sortWithinPartitions("id", "gid", "pn").withColumn("roles", names).write
     .option("parquet.block.size", row_group_bytes).option("parquet.bloom.filter.enabled#id", "true")
     .mode("errorifexists").parquet(path))


def play_history(spark: SparkSession, path: str, ids: str | Iterable[str]) -> DataFrame:
    """Every play of the people ``ids`` from the appearances stored in ``path``.

    Ids compare exactly; unknown ones give no rows. Plays that are stored twice count once.
    """
    wanted = sorted({ids} if isinstance(ids, str) else set(ids))
    found = spark.read.parquet(path)
    return found.where(F.col("id").isin(wanted) if wanted else F.lit(False)).dropDuplicates(["id", "gid", "pn"])
