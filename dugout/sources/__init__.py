"""Table specifications, readers and the release catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dugout.sources.catalog import Catalog
from dugout.sources.readers import SCAN_TABLES, GameLevel, SeasonLevel, TableLocation, TableStore, scan_table
from dugout.sources.specs import GAME_LEVEL, SEASON_LEVEL, TableSpec, game_spec, season_spec

# Table name -> Parquet file in a folder of tables. Season-level tables are
# stored as ``season_<name>`` beside the game-level ones.
FOLDER_FILES = {name: f"{name}.parquet" for name in SCAN_TABLES}
SEASON_FILES = {name: f"{name if name == 'people' else f'season_{name}'}.parquet" for name in SEASON_LEVEL}


def folder_store(spark: SparkSession, root: str) -> TableStore:
    """A store over a folder holding one Parquet file per table."""
    return TableStore.folder(spark, root, FOLDER_FILES)


def game_level(spark: SparkSession, root: str) -> GameLevel:
    """Game-level readers over a folder of tables."""
    return GameLevel(folder_store(spark, root))


def season_level(spark: SparkSession, root: str) -> SeasonLevel:
    """Season-level readers over a folder of tables."""
    return SeasonLevel(TableStore.folder(spark, root, SEASON_FILES))


__all__ = [
    "Catalog",
    "FOLDER_FILES",
    "GAME_LEVEL",
    "GameLevel",
    "SEASON_LEVEL",
    "SeasonLevel",
    "TableLocation",
    "TableSpec",
    "TableStore",
    "folder_store",
    "game_level",
    "game_spec",
    "scan_table",
    "season_level",
    "season_spec",
]
