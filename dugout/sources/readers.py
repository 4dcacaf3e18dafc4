"""Readers for game-level and season-level tables.

Every reader reads Parquet with the table's declared schema (never schema
inference), prunes by season before reading, applies its keyword filters
ANDed together before the ordered projection, and returns a lazy DataFrame.
Arguments are validated before any data is touched.

Storage is described by a :class:`TableStore`: each table is either one
whole location (a file or folder) or a map from season text to the files of
that season, as a published release lays it out. With a season map, pruning
selects paths, so only the requested seasons are opened; with a whole
location, the season predicate is pushed into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout.errors import DataNotAvailableError
from dugout.functions.filters import (
    DEFAULT,
    as_values,
    either_side,
    game_type_values,
    membership,
    position_codes,
    select_columns,
)
from dugout.functions.seasons import describe_runs, season_keys
from dugout.sources.specs import GAME_LEVEL, SEASON_LEVEL, TableSpec, ddl_from_columns, game_spec, season_spec


@dataclass
class TableLocation:
    """Where one table's data lives, and which of its seasons have no good copy anywhere."""

    paths: list[str] = field(default_factory=list)
    partitions: dict[str, list[str]] | None = None
    lost: list[str] = field(default_factory=list)


class TableStore:
    """Locations of the tables of one snapshot, by table name."""

    def __init__(self, spark: SparkSession, locations: dict[str, TableLocation]):
        self.spark = spark
        self.locations = locations
        self._seasons: dict[str, list[int]] = {}

    @classmethod
    def folder(cls, spark: SparkSession, root: str, files: dict[str, str]) -> "TableStore":
        """A store where table ``name`` is the Parquet file ``root/files[name]``."""
        root = root.rstrip("/")
        return cls(spark, {name: TableLocation([f"{root}/{f}"]) for name, f in files.items()})

    def location(self, name: str) -> TableLocation:
        if name not in self.locations:
            raise DataNotAvailableError(f"table {name!r} is not in this store; present: {', '.join(sorted(self.locations))}")
        return self.locations[name]

    def scan(self, name: str, schema: StructType, seasons: list[int] | None = None) -> DataFrame:
        """Read a table with ``schema``; with a season map, open only ``seasons``."""
        loc = self.location(name)
        reader = self.spark.read.schema(schema)
        lost = [k for k in loc.lost if seasons is None or k.strip() in {str(s) for s in seasons}]
        if lost:
            raise DataNotAvailableError(f"table {name!r}: no release has a good copy of season(s) {describe_runs(lost)}")
        if loc.partitions is not None:
            if seasons is None:
                keys = list(loc.partitions)
            else:
                wanted = {str(s) for s in seasons}
                keys = [k for k in loc.partitions if k.strip() in wanted]
            paths = sorted({p for k in keys for p in loc.partitions[k]})
            if not paths:
                return self.spark.createDataFrame([], schema)
            return reader.parquet(*paths)
        return reader.parquet(*loc.paths)

    def stored_schema(self, name: str) -> StructType:
        """The schema found in the table's files, for tables whose columns nothing declares."""
        loc = self.location(name)
        paths = loc.paths or next(iter((loc.partitions or {}).values()))
        return self.spark.read.parquet(*paths[:1]).schema

    def seasons_present(self, name: str, season_column: str, schema: StructType) -> list[int]:
        """Seasons that have rows, from the season map or a pruned distinct scan."""
        if name in self._seasons:
            return self._seasons[name]
        loc = self.location(name)
        if loc.partitions is not None:
            # Lost seasons count as present, so that reading one says why it can't be served.
            found = sorted({int(k) for k in [*loc.partitions, *loc.lost]})
        else:
            df = self.scan(name, schema).select(season_column).where(F.col(season_column).isNotNull()).distinct()
            # Bounded: one small integer per season.
            found = sorted(int(r[0]) for r in df.collect())
        self._seasons[name] = found
        return found


def _check_filters(spec: TableSpec, given: dict[str, Any]) -> None:
    allowed = set(spec.filters) | set(spec.either)
    unknown = [k for k, v in given.items() if k not in allowed and v is not None]
    if unknown:
        raise ValueError(
            f"table {spec.name!r} has no filter {', '.join(unknown)}; valid filters: {', '.join(sorted(allowed)) or 'none'}"
        )


def _check_columns(spec_columns: list[str], columns: Any) -> None:
    if columns is None:
        return
    if isinstance(columns, (str, bytes)):
        raise ValueError("columns must be a list of names, not a single string")
    unknown = [c for c in columns if c not in spec_columns]
    if unknown:
        raise ValueError(f"unknown column(s) {unknown!r}; valid columns: {', '.join(spec_columns)}")


class GameLevel:
    """Readers for the seven game-level tables, with the safe default filters.

    Box tables (batting, pitching, fielding, team_stats) default to the
    best-estimate ``value`` stat type, and every table with game types defaults
    to regular-season games unless a game id is given.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def _read(
        self,
        name: str,
        seasons: Any,
        all_seasons: bool,
        *,
        columns: Any = None,
        game_type: Any = DEFAULT,
        stattype: Any = DEFAULT,
        position: Any = None,
        **filters: Any,
    ) -> DataFrame:
        spec = game_spec(name)
        _check_filters(spec, filters)
        _check_columns(spec.columns, columns)
        if seasons is not None and all_seasons:
            raise ValueError("give either seasons or all_seasons=True, not both")
        keys = season_keys(seasons)
        if spec.partitioned and keys is None and not all_seasons:
            raise ValueError(f"{name} is partitioned by season: pass seasons=... or all_seasons=True")
        types = game_type_values(game_type, filters.get("game_id")) if spec.has_game_type else None
        if not spec.has_game_type and game_type is not DEFAULT:
            raise ValueError(f"table {name!r} has no game-type filter")
        if not spec.has_stattype and stattype is not DEFAULT:
            raise ValueError(f"table {name!r} has no stat-type filter")
        stat = ("value" if stattype is DEFAULT else stattype) if spec.has_stattype else None
        codes = position_codes(position) if spec.has_position else None
        if position is not None and not spec.has_position:
            raise ValueError(f"table {name!r} has no position filter")

        if spec.partitioned and keys:
            present = self.store.seasons_present(name, spec.season_column, spec.schema)
            missing = [k for k in keys if k not in present]
            if missing:
                raise DataNotAvailableError(
                    f"{name}: season(s) {missing} not published; available: {describe_runs(present) or 'none'}"
                )
        df = self.store.scan(name, spec.schema, keys if spec.partitioned else None)
        if keys is not None:
            df = df.where(F.col(spec.season_column).isin(keys)) if keys else df.where(F.lit(False))
        for kw, col in spec.filters.items():
            df = membership(df, col, filters.get(kw))
        for kw, pair in spec.either.items():
            df = either_side(df, pair, filters.get(kw))
        if types is not None:
            df = df.where(F.col("gametype").isin(types))
        if stat is not None:
            df = membership(df, "stattype", stat)
        if codes is not None:
            df = df.where(F.col("d_pos").isin(codes)) if codes else df.where(F.lit(False))
        return select_columns(df, columns)

    def plays(self, seasons=None, *, all_seasons=False, team=None, game_id=None, game_type=DEFAULT, columns=None, **unsupported):
        """One row per play; ``team`` matches the batting or pitching side."""
        return self._read("plays", seasons, all_seasons, team=team, game_id=game_id, game_type=game_type, columns=columns, **unsupported)

    def game_info(self, seasons=None, *, team=None, game_id=None, game_type=DEFAULT, columns=None, **unsupported):
        """One row per game; ``team`` matches the visiting or home side."""
        return self._read("game_info", seasons, False, team=team, game_id=game_id, game_type=game_type, columns=columns, **unsupported)

    def team_stats(self, seasons=None, *, all_seasons=False, team=None, game_id=None, game_type=DEFAULT,
                   stattype=DEFAULT, columns=None, **unsupported):
        """One row per team, game and stat type; ``team`` matches the team's own side only."""
        return self._read("team_stats", seasons, all_seasons, team=team, game_id=game_id, game_type=game_type,
                          stattype=stattype, columns=columns, **unsupported)

    def batting(self, seasons=None, *, all_seasons=False, player_id=None, team=None, game_id=None,
                game_type=DEFAULT, stattype=DEFAULT, columns=None, **unsupported):
        """One row per batter, game, team and stat type."""
        return self._read("batting", seasons, all_seasons, player_id=player_id, team=team, game_id=game_id,
                          game_type=game_type, stattype=stattype, columns=columns, **unsupported)

    def pitching(self, seasons=None, *, all_seasons=False, player_id=None, team=None, game_id=None,
                 game_type=DEFAULT, stattype=DEFAULT, columns=None, **unsupported):
        """One row per pitcher, game, team and stat type."""
        return self._read("pitching", seasons, all_seasons, player_id=player_id, team=team, game_id=game_id,
                          game_type=game_type, stattype=stattype, columns=columns, **unsupported)

    def fielding(self, seasons=None, *, all_seasons=False, player_id=None, team=None, game_id=None,
                 position=None, game_type=DEFAULT, stattype=DEFAULT, columns=None, **unsupported):
        """One row per fielder, game, team, sequence, position and stat type."""
        return self._read("fielding", seasons, all_seasons, player_id=player_id, team=team, game_id=game_id,
                          position=position, game_type=game_type, stattype=stattype, columns=columns, **unsupported)

    def all_players(self, seasons=None, *, player_id=None, team=None, columns=None, **unsupported):
        """One row per player, team and season; there is no game-type default."""
        if unsupported:
            raise ValueError(f"all_players has no filter {', '.join(unsupported)}; valid: player_id, team")
        return self._read("all_players", seasons, False, player_id=player_id, team=team, columns=columns)


class SeasonLevel:
    """Readers for the season-level tables, built from their specifications.

    Each reader is the same operation: scan, season filter on the table's own
    season column, then optional id filters; there are no default filters.
    A table has the columns that the catalog declares (``declared``: table name
    -> list of (name, catalog type)), else its fixed schema, else the columns of
    its files.
    """

    def __init__(self, store: TableStore, declared: dict[str, list[tuple[str, str]]] | None = None):
        self.store = store
        self.declared = declared or {}

    def schema(self, name: str) -> StructType:
        spec = season_spec(name)
        if name in self.declared:
            return StructType.fromDDL(ddl_from_columns(self.declared[name]))
        if spec.ddl is not None:
            return spec.schema
        return self.store.stored_schema(name)

    def read(self, name: str, seasons: Any = None, **filters: Any) -> DataFrame:
        spec = season_spec(name)
        _check_filters(spec, filters)
        if seasons is not None and spec.season_column is None:
            raise ValueError(f"table {name!r} has no season column, so it takes no seasons argument")
        keys = season_keys(seasons)
        df = self.store.scan(name, self.schema(name))
        if keys is not None:
            df = df.where(F.col(spec.season_column).isin(keys)) if keys else df.where(F.lit(False))
        for kw, col in spec.filters.items():
            df = membership(df, col, filters.get(kw))
        return df

    def __getattr__(self, name: str):
        if name in SEASON_LEVEL:
            spec = SEASON_LEVEL[name]

            def reader(seasons: Any = None, **filters: Any) -> DataFrame:
                return self.read(name, seasons, **filters)

            reader.__name__ = name
            reader.__doc__ = (
                f"Season-level {name}: key ({', '.join(spec.primary_key)}), "
                f"season column {spec.season_column or 'none'}, filters {', '.join(spec.filters) or 'none'}."
            )
            return reader
        raise AttributeError(name)

    def people(self, *, player_id: Any = None, **rest: Any) -> DataFrame:
        """The person dimension; it has no season column."""
        if "seasons" in rest:
            raise ValueError("people has no season column, so it takes no seasons argument")
        return self.read("people", None, player_id=player_id, **rest)


# Names accepted by scan_table, with their specifications: the game-level
# tables, people, and the other season-level tables as ``season_<name>``.
SCAN_TABLES = {**GAME_LEVEL, **{name if name == "people" else f"season_{name}": spec
                                for name, spec in SEASON_LEVEL.items()}}


def scan_table(store: TableStore, name: str, seasons: Any = None, *, all_seasons: bool = False) -> DataFrame:
    """Every row of a catalogued table by name, optionally pruned to seasons.

    No default filters apply. Giving both ``seasons`` and ``all_seasons`` is an
    error; an unknown name is an error listing valid names. A requested season
    with no rows is an error for partitioned game tables and yields no rows for
    whole-file tables.
    """
    if name not in SCAN_TABLES:
        raise ValueError(f"unknown table {name!r}; valid tables: {', '.join(SCAN_TABLES)}")
    if seasons is not None and all_seasons:
        raise ValueError("give either seasons or all_seasons=True, not both")
    keys = season_keys(seasons)
    spec = SCAN_TABLES[name]
    if keys is not None and spec.season_column is None:
        raise ValueError(f"table {name!r} has no season column, so it takes no seasons argument")
    if spec.partitioned and keys:
        present = store.seasons_present(name, spec.season_column, spec.schema)
        missing = [k for k in keys if k not in present]
        if missing:
            raise DataNotAvailableError(
                f"{name}: season(s) {missing} not published; available: {describe_runs(present) or 'none'}"
            )
    schema = store.stored_schema(name) if spec.ddl is None else spec.schema
    df = store.scan(name, schema, keys if spec.partitioned else None)
    if keys is not None:
        df = df.where(F.col(spec.season_column).isin(keys)) if keys else df.where(F.lit(False))
    return df


__all__ = ["GameLevel", "SeasonLevel", "TableLocation", "TableStore", "scan_table", "as_values"]
