"""Reader rules on small hand-built tables: membership, defaults, seasons, projection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dugout.errors import DataNotAvailableError
from dugout.functions.filters import as_values, game_type_values, position_codes, DEFAULT
from dugout.functions.seasons import describe_runs, season_keys
from dugout.sources import GameLevel, SeasonLevel, TableStore, scan_table
from dugout.sources.specs import GAME_LEVEL, SEASON_LEVEL


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """A store with small batting, fielding, plays, game_info and people tables written to Parquet."""
    root = tmp_path_factory.mktemp("tables")
    bat = GAME_LEVEL["batting"].schema
    d = dt.date(2001, 5, 1)
    batting = [
        _row(bat, gid="NYA200105010", id="ruthb101", team="NYA", stattype="value", b_hr=2, b_h=3, gametype="regular",
             date=d, season=2001),
        _row(bat, gid="NYA200105010", id="ruthb101", team="NYA", stattype="official", b_hr=1, b_h=3, gametype="regular",
             date=d, season=2001),
        _row(bat, gid="NYA200110200", id="ruthb101", team="NYA", stattype="value", b_hr=1, gametype="worldseries",
             date=d, season=2001),
        _row(bat, gid="BOS200206010", id="other001", team="BOS", stattype="value", b_hr=4, gametype=None, date=d,
             season=2002),
        _row(bat, gid="BOS200206010", id="ruth b101", team="BOS", stattype="value", b_hr=7, gametype="regular",
             date=d, season=2002),
    ]
    spark.createDataFrame(batting, bat).write.parquet(str(root / "batting.parquet"))
    fld = GAME_LEVEL["fielding"].schema
    fielding = [
        _row(fld, gid="G1", id="a", team="T", d_seq=1, d_pos=p, stattype="value", gametype="regular", date=d,
             season=2001) for p in range(1, 10)
    ]
    spark.createDataFrame(fielding, fld).write.parquet(str(root / "fielding.parquet"))
    pl = GAME_LEVEL["plays"].schema
    plays = [
        _row(pl, gid="G1", pn=1, batteam="NYA", pitteam="BOS", gametype="regular", season=2001, event="S8", date=d),
        _row(pl, gid="G1", pn=2, batteam="BOS", pitteam="NYA", gametype="regular", season=2001, event="K", date=d),
        _row(pl, gid="G2", pn=1, batteam="NYA", pitteam="NYA", gametype="lcs", season=2001, event="HR", date=d),
    ]
    spark.createDataFrame(plays, pl).write.parquet(str(root / "plays.parquet"))
    gi = GAME_LEVEL["game_info"].schema
    games = [_row(gi, gid="G1", visteam="BOS", hometeam="NYA", gametype="regular", season=2001, date=d),
             _row(gi, gid="G2", visteam="NYA", hometeam="NYA", gametype=None, season=2001, date=d)]
    spark.createDataFrame(games, gi).write.parquet(str(root / "game_info.parquet"))
    pe = SEASON_LEVEL["people"].schema
    # Names are made up for the test.
    people = [_row(pe, player_id="ruthba01", retro_id="ruthb101", name_first=" Babé ", name_last="Ruth")]
    spark.createDataFrame(people, pe).write.parquet(str(root / "people.parquet"))
    files = {n: f"{n}.parquet" for n in ("batting", "fielding", "plays", "game_info", "people")}
    return TableStore.folder(spark, str(root), files)


def test_membership_normalisation():
    assert as_values(None) is None
    assert as_values("NYA") == ["NYA"]
    assert as_values(b"x") == [b"x"]
    assert as_values(7) == [7]
    assert as_values(("a", "b")) == ["a", "b"]
    assert as_values([]) == []


def test_game_type_rules():
    assert game_type_values(DEFAULT, None) == ["regular"]
    assert game_type_values(DEFAULT, "G1") is None
    assert game_type_values(None, None) is None
    assert game_type_values("lcs", "G1") == ["lcs"]
    with pytest.raises(ValueError, match="valid game types"):
        game_type_values("spring", None)


def test_position_rules():
    assert position_codes(["ss", "CF", 2]) == [6, 8, 2]
    assert position_codes(12) == [12]
    with pytest.raises(ValueError):
        position_codes("6")
    with pytest.raises(ValueError):
        position_codes("DH")


def test_season_keys():
    assert season_keys([2024, "2024", " 2023"]) == [2024, 2023]
    with pytest.raises(TypeError):
        season_keys(True)
    with pytest.raises(TypeError):
        season_keys([2024.0])
    assert describe_runs([1897, 1898, 1899, 2001]) == "1897-1899, 2001"
    assert describe_runs([2001, 2002]) == "2001, 2002"
    assert describe_runs(["2001", "x"]) == "2001, x"


def test_default_filters_and_stattype(store):
    gl = GameLevel(store)
    rows = gl.batting([2001]).collect()
    assert [(r.stattype, r.b_hr) for r in rows] == [("value", 2)]
    official = gl.batting(2001, stattype="official").collect()
    assert [r.b_hr for r in official] == [1]
    both = gl.batting(2001, stattype=None, game_type=None).agg(F.sum("b_hr")).first()[0]
    assert both == 4
    ws = gl.batting(2001, game_type="worldseries").collect()
    assert [r.b_hr for r in ws] == [1]


def test_game_id_lifts_game_type_default(store):
    gl = GameLevel(store)
    assert gl.batting(2001, game_id="NYA200110200").count() == 1
    assert gl.batting(2001, game_id="NYA200110200", game_type="regular").count() == 0


def test_null_game_type_dropped_by_any_filter(store):
    gl = GameLevel(store)
    assert gl.batting(2002, game_type=None).count() == 2
    assert gl.batting(2002).count() == 1
    assert gl.batting(2002, game_type=list(("regular", "lcs"))).count() == 1


def test_membership_exact_text_and_empty_list(store):
    gl = GameLevel(store)
    assert gl.batting(2002, player_id="ruth b101").count() == 1
    assert gl.batting(2002, player_id="RUTH B101").count() == 0
    assert gl.batting(2002, player_id=[]).count() == 0
    assert gl.batting(all_seasons=True, team=("NYA",), game_type=None, stattype=None).count() == 3


def test_either_side_keeps_row_once(store):
    gl = GameLevel(store)
    assert gl.plays(2001, team="NYA", game_type=None).count() == 3
    assert gl.game_info(team="NYA", game_type=None).count() == 2
    assert gl.game_info(team="NYA").count() == 1


def test_positions_filter(store):
    gl = GameLevel(store)
    got = sorted(r.d_pos for r in gl.fielding(2001, position=["P", "ss", 9]).collect())
    assert got == [1, 6, 9]


def test_season_errors(store):
    gl = GameLevel(store)
    with pytest.raises(DataNotAvailableError, match="available: 2001-2002|available: 2001, 2002"):
        gl.batting([2001, 1999])
    with pytest.raises(ValueError, match="not both"):
        gl.batting(2001, all_seasons=True)
    with pytest.raises(ValueError, match="partitioned"):
        gl.batting()
    with pytest.raises(TypeError):
        gl.batting(True)
    # A whole-file table gives no rows for an absent season.
    assert gl.game_info(1950).count() == 0


def test_projection_order_and_unknown_columns(store):
    gl = GameLevel(store)
    df = gl.plays(2001, columns=["pn", "gid"])
    assert df.columns == ["pn", "gid"]
    with pytest.raises(ValueError, match="unknown column"):
        gl.plays(2001, columns=["gid", "GID"])
    with pytest.raises(ValueError, match="single string"):
        gl.plays(2001, columns="gid")


def test_filter_columns_need_not_be_selected(store):
    gl = GameLevel(store)
    assert gl.batting(2001, player_id="ruthb101", columns=["b_hr"]).collect()[0].b_hr == 2


def test_unknown_filter_is_error(store):
    gl = GameLevel(store)
    with pytest.raises(ValueError):
        gl.game_info(stattype="value")


def test_season_level_reader_and_people(store):
    sl = SeasonLevel(store)
    people = sl.people(player_id="ruthba01").collect()
    assert people[0].name_first == " Babé "
    with pytest.raises(ValueError, match="no season column"):
        sl.people(seasons=2001)
    assert sl.people(player_id=[]).count() == 0


def test_scan_table_by_name(store):
    df = scan_table(store, "batting", 2002)
    assert df.count() == 2 and df.columns == GAME_LEVEL["batting"].columns
    with pytest.raises(ValueError, match="valid tables"):
        scan_table(store, "nope")
    with pytest.raises(DataNotAvailableError):
        scan_table(store, "batting", 1990)
    assert scan_table(store, "game_info", 1990).count() == 0
    with pytest.raises(ValueError, match="no season column"):
        scan_table(store, "people", 2001)


def test_season_pruning_reaches_the_scan(store):
    plan = GameLevel(store).plays(2001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "season" in plan


def test_registry_reader_for_a_catalog_declared_table(spark, tmp_path):
    """Any season-level table reads through its specification once its declared columns are known."""
    declared = {"teams": [("year_id", "Int32"), ("team_id", "String"), ("lg_id", "String"), ("g", "Int32")],
                "parks": [("id", "String")]}
    spark.createDataFrame([(2001, "NYA", "EL", 162), (2001, "BOS", None, 161), (2002, "NYA", "EL", 160)],
                          "year_id int, team_id string, lg_id string, g int").write.parquet(str(tmp_path / "teams"))
    spark.createDataFrame([("P1",)], "id string").write.parquet(str(tmp_path / "parks"))
    store = TableStore.folder(spark, str(tmp_path), {"teams": "teams", "parks": "parks"})
    sl = SeasonLevel(store, declared)
    assert sl.teams(2001).count() == 2
    assert sl.teams([2001, 2002], team_id="NYA").count() == 2
    # A null league never matches a league filter.
    assert sl.teams(2001, lg_id="EL").count() == 1
    assert sl.teams(1990).count() == 0
    assert sl.parks().count() == 1
    with pytest.raises(ValueError, match="no season column"):
        sl.parks(2001)
    with pytest.raises(ValueError, match="no filter"):
        sl.teams(2001, player_id="x")
