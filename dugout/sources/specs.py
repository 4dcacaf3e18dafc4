"""Declarative specifications of every table the library reads.

A specification names a table's columns and types in declared order, its
primary key, its season column and the keyword filters its reader offers.
Readers, scans, audits and publishing all work from these records, so a new
table needs a specification, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# Catalog type names and the Spark SQL types they declare.
TYPE_NAMES = {
    "String": "string",
    "Utf8": "string",
    "Int8": "tinyint",
    "Int16": "smallint",
    "Int32": "int",
    "Int64": "bigint",
    "Float32": "float",
    "Float64": "double",
    "Boolean": "boolean",
    "Date": "date",
    "Datetime": "timestamp",
}


def spark_type(type_name: str) -> str:
    """Spark SQL type for a catalog type name such as ``Int16``."""
    base = type_name.split("(")[0]
    if base not in TYPE_NAMES:
        raise ValueError(f"unknown column type {type_name!r}; known: {', '.join(TYPE_NAMES)}")
    return TYPE_NAMES[base]


def catalog_type(spark_sql_type: str) -> str:
    """Catalog type name for a Spark SQL type (inverse of :func:`spark_type`)."""
    for name, sql in TYPE_NAMES.items():
        if sql == spark_sql_type and name not in ("Utf8",):
            return name
    raise ValueError(f"no catalog type for {spark_sql_type!r}")


@dataclass(frozen=True)
class TableSpec:
    """One table: source, name, declared DDL, key, season column, filters."""

    source: str
    name: str
    ddl: str | None
    primary_key: tuple[str, ...]
    season_column: str | None
    partitioned: bool = False
    # keyword argument of the reader -> column it filters
    filters: dict[str, str] = field(default_factory=dict)
    # filters matched on either of two columns (keyword -> (a, b))
    either: dict[str, tuple[str, str]] = field(default_factory=dict)
    has_game_type: bool = False
    has_stattype: bool = False
    has_position: bool = False

    @property
    def schema(self) -> StructType:
        if self.ddl is None:
            raise ValueError(f"table {self.name!r} has no fixed schema; read it with its catalog columns")
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _ddl(text: str) -> str:
    return " ".join(text.split())


PLAYS_DDL = _ddl("""
gid string, event string, inning tinyint, top_bot tinyint, vis_home tinyint, site string,
batteam string, pitteam string, score_v tinyint, score_h tinyint, batter string, pitcher string,
lp tinyint, bat_f tinyint, bathand string, pithand string, balls tinyint, strikes tinyint,
`count` string, pitches string, nump tinyint, pa tinyint, ab tinyint, single tinyint, double tinyint,
triple tinyint, hr tinyint, sh tinyint, sf tinyint, hbp tinyint, walk tinyint, k tinyint,
xi tinyint, roe tinyint, fc tinyint, othout tinyint, noout tinyint, oth tinyint, bip tinyint,
bunt tinyint, ground tinyint, fly tinyint, line tinyint, iw tinyint, gdp tinyint, othdp tinyint,
tp tinyint, fle tinyint, wp tinyint, pb tinyint, bk tinyint, oa tinyint, di tinyint, sb2 tinyint,
sb3 tinyint, sbh tinyint, cs2 tinyint, cs3 tinyint, csh tinyint, pko1 tinyint, pko2 tinyint,
pko3 tinyint, k_safe tinyint, e1 tinyint, e2 tinyint, e3 tinyint, e4 tinyint, e5 tinyint,
e6 tinyint, e7 tinyint, e8 tinyint, e9 tinyint, outs_pre tinyint, outs_post tinyint, br1_pre string,
br2_pre string, br3_pre string, br1_post string, br2_post string, br3_post string, lob_id1 string,
lob_id2 string, lob_id3 string, pr1_pre string, pr2_pre string, pr3_pre string, pr1_post string,
pr2_post string, pr3_post string, run_b string, run1 string, run2 string, run3 string,
prun_b string, prun1 string, prun2 string, prun3 string, ur_b tinyint, ur1 tinyint, ur2 tinyint,
ur3 tinyint, rbi_b tinyint, rbi1 tinyint, rbi2 tinyint, rbi3 tinyint, runs tinyint, rbi tinyint,
er tinyint, tur tinyint, l1 string, l2 string, l3 string, l4 string, l5 string, l6 string,
l7 string, l8 string, l9 string, lf1 tinyint, lf2 tinyint, lf3 tinyint, lf4 tinyint, lf5 tinyint,
lf6 tinyint, lf7 tinyint, lf8 tinyint, lf9 tinyint, f2 string, f3 string, f4 string, f5 string,
f6 string, f7 string, f8 string, f9 string, po0 tinyint, po1 tinyint, po2 tinyint, po3 tinyint,
po4 tinyint, po5 tinyint, po6 tinyint, po7 tinyint, po8 tinyint, po9 tinyint, a1 tinyint,
a2 tinyint, a3 tinyint, a4 tinyint, a5 tinyint, a6 tinyint, a7 tinyint, a8 tinyint, a9 tinyint,
fseq string, batout1 tinyint, batout2 tinyint, batout3 tinyint, brout_b tinyint, brout1 tinyint,
brout2 tinyint, brout3 tinyint, firstf tinyint, loc string, hittype string, dpopp tinyint,
`pivot` tinyint, pn smallint, umphome string, ump1b string, ump2b string, ump3b string, umplf string,
umprf string, date date, gametype string, pbp string, season smallint
""")

GAME_INFO_DDL = _ddl("""
gid string, visteam string, hometeam string, site string, date date, number tinyint,
starttime string, daynight string, innings tinyint, tiebreaker tinyint, usedh string, htbf string,
timeofgame smallint, attendance string, fieldcond string, precip string, sky string, temp string,
winddir string, windspeed tinyint, oscorer string, forfeit string, suspend int, umphome string,
ump1b string, ump2b string, ump3b string, umplf string, umprf string, wp string, lp string,
save string, gametype string, vruns tinyint, hruns tinyint, wteam string, lteam string, line string,
batteries string, lineups string, box string, pbp string, season smallint
""")

GAME_CONTEXT_DDL = """date date, number tinyint, site string, vishome string, opp string, win tinyint,
loss tinyint, tie tinyint, gametype string, box string, pbp string, season smallint"""

BATTING_DDL = _ddl("""
gid string, id string, team string, b_lp tinyint, b_seq tinyint, stattype string, b_pa tinyint,
b_ab tinyint, b_r tinyint, b_h tinyint, b_d tinyint, b_t tinyint, b_hr tinyint, b_rbi tinyint,
b_sh tinyint, b_sf tinyint, b_hbp tinyint, b_w tinyint, b_iw tinyint, b_k tinyint, b_sb tinyint,
b_cs tinyint, b_gdp tinyint, b_xi tinyint, b_roe tinyint, dh tinyint, ph tinyint, pr tinyint,
""" + GAME_CONTEXT_DDL)

PITCHING_DDL = _ddl("""
gid string, id string, team string, p_seq tinyint, stattype string, p_ipouts tinyint,
p_noout tinyint, p_bfp tinyint, p_h tinyint, p_d tinyint, p_t tinyint, p_hr tinyint, p_r tinyint,
p_er tinyint, p_w tinyint, p_iw tinyint, p_k tinyint, p_hbp tinyint, p_wp tinyint, p_bk tinyint,
p_sh tinyint, p_sf tinyint, p_sb tinyint, p_cs tinyint, p_pb tinyint, wp tinyint, lp tinyint,
save tinyint, p_gs tinyint, p_gf tinyint, p_cg tinyint,
""" + GAME_CONTEXT_DDL)

FIELDING_DDL = _ddl("""
gid string, id string, team string, d_seq tinyint, d_pos tinyint, stattype string, d_ifouts tinyint,
d_po tinyint, d_a tinyint, d_e tinyint, d_dp tinyint, d_tp tinyint, d_pb tinyint, d_wp tinyint,
d_sb tinyint, d_cs tinyint, d_gs tinyint,
""" + GAME_CONTEXT_DDL)

TEAM_STATS_DDL = _ddl(
    "gid string, team string, "
    + ", ".join(f"inn{i} string" for i in range(1, 29))
    + """, lob tinyint, mgr string, stattype string, b_pa tinyint, b_ab tinyint,
b_r tinyint, b_h tinyint, b_d tinyint, b_t tinyint, b_hr tinyint, b_rbi tinyint, b_sh tinyint,
b_sf tinyint, b_hbp tinyint, b_w tinyint, b_iw tinyint, b_k tinyint, b_sb tinyint, b_cs tinyint,
b_gdp tinyint, b_xi tinyint, b_roe tinyint, p_ipouts tinyint, p_noout tinyint, p_bfp tinyint,
p_h tinyint, p_d tinyint, p_t tinyint, p_hr tinyint, p_r tinyint, p_er tinyint, p_w tinyint,
p_iw tinyint, p_k tinyint, p_hbp tinyint, p_wp tinyint, p_bk tinyint, p_sh tinyint, p_sf tinyint,
p_sb tinyint, p_cs tinyint, p_pb tinyint, d_po tinyint, d_a tinyint, d_e tinyint, d_dp tinyint,
d_tp tinyint, d_pb tinyint, d_wp tinyint, d_sb tinyint, d_cs tinyint, """
    + ", ".join(f"start_l{i} string" for i in range(1, 10))
    + ", "
    + ", ".join(f"start_f{i} string" for i in range(1, 11))
    + ", "
    + GAME_CONTEXT_DDL
)

ALL_PLAYERS_DDL = _ddl("""
id string, last string, first string, bat string, throw string, team string, g smallint,
g_p tinyint, g_sp tinyint, g_rp tinyint, g_c smallint, g_1b smallint, g_2b smallint, g_3b smallint,
g_ss smallint, g_lf smallint, g_cf smallint, g_rf smallint, g_of smallint, g_dh smallint,
g_ph tinyint, g_pr tinyint, first_g int, last_g int, season smallint
""")

PEOPLE_DDL = _ddl("""
player_id string, retro_id string, name_first string, name_last string, name_given string,
birth_year int, birth_month int, birth_day int, birth_country string, weight int, height int,
bats string, throws string, debut string, final_game string
""")

SEASON_BATTING_DDL = _ddl("""
player_id string, year_id int, stint int, team_id string, lg_id string, g int, ab int, r int,
h int, x2b int, x3b int, hr int, rbi int, sb int, cs int, bb int, so int, ibb int, hbp int,
sh int, sf int, gidp int
""")

SEASON_TEAMS_DDL = _ddl("""
year_id int, lg_id string, team_id string, franch_id string, name string, park string, g int, w int,
l int, r int, ra int, attendance int, lg_win string, ws_win string
""")

SEASON_SALARIES_DDL = _ddl("""
year_id int, team_id string, lg_id string, player_id string, salary int
""")

_BOX = dict(partitioned=True, has_game_type=True, has_stattype=True)

GAME_LEVEL: dict[str, TableSpec] = {
    "plays": TableSpec(
        "gamelevel", "plays", PLAYS_DDL, ("gid", "pn"), "season", partitioned=True,
        filters={"game_id": "gid"}, either={"team": ("batteam", "pitteam")}, has_game_type=True,
    ),
    "game_info": TableSpec(
        "gamelevel", "game_info", GAME_INFO_DDL, ("gid",), "season",
        filters={"game_id": "gid"}, either={"team": ("visteam", "hometeam")}, has_game_type=True,
    ),
    "team_stats": TableSpec(
        "gamelevel", "team_stats", TEAM_STATS_DDL, ("gid", "team", "stattype"), "season",
        filters={"team": "team", "game_id": "gid"}, **_BOX,
    ),
    "batting": TableSpec(
        "gamelevel", "batting", BATTING_DDL, ("gid", "id", "team", "stattype"), "season",
        filters={"player_id": "id", "team": "team", "game_id": "gid"}, **_BOX,
    ),
    "pitching": TableSpec(
        "gamelevel", "pitching", PITCHING_DDL, ("gid", "id", "team", "stattype"), "season",
        filters={"player_id": "id", "team": "team", "game_id": "gid"}, **_BOX,
    ),
    "fielding": TableSpec(
        "gamelevel", "fielding", FIELDING_DDL, ("gid", "id", "team", "d_seq", "d_pos", "stattype"), "season",
        filters={"player_id": "id", "team": "team", "game_id": "gid"}, has_position=True, **_BOX,
    ),
    "all_players": TableSpec(
        "gamelevel", "all_players", ALL_PLAYERS_DDL, ("id", "team", "season"), "season",
        filters={"player_id": "id", "team": "team"},
    ),
}


def _seasonal(name, key, season="year_id", ddl=None, **filters):
    return TableSpec("seasonal", name, ddl, tuple(key.split(", ")), season, filters=filters)


_P = {"player_id": "player_id"}
_PTL = {"player_id": "player_id", "team_id": "team_id", "lg_id": "lg_id"}
_PL = {"player_id": "player_id", "lg_id": "lg_id"}
_TL = {"team_id": "team_id", "lg_id": "lg_id"}

# The season-level tables: reader name, primary key, season column and filters.
SEASON_LEVEL: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _seasonal("allstar_full", "player_id, year_id, game_num, game_id, team_id, lg_id", **_PTL),
        _seasonal("appearances", "year_id, team_id, player_id", **_PTL),
        _seasonal("awards_managers", "year_id, award_id, lg_id, player_id", **_PL),
        _seasonal("awards_players", "year_id, award_id, lg_id, player_id, notes", **_PL),
        _seasonal("awards_share_managers", "award_id, year_id, lg_id, player_id", **_PL),
        _seasonal("awards_share_players", "award_id, year_id, lg_id, player_id", **_PL),
        _seasonal("batting", "player_id, year_id, stint", ddl=SEASON_BATTING_DDL, **_PTL),
        _seasonal("batting_post", "year_id, round, player_id", **_PTL),
        _seasonal("college_playing", "player_id, school_id, year_id", **_P),
        _seasonal("fielding", "player_id, year_id, stint, pos", **_PTL),
        _seasonal("fielding_of", "player_id, year_id, stint", **_P),
        _seasonal("fielding_of_split", "player_id, year_id, stint, pos", **_PTL),
        _seasonal("fielding_post", "player_id, year_id, round, pos", **_PTL),
        _seasonal("hall_of_fame", "player_id, year_id, voted_by, category", **_P),
        _seasonal("home_games", "year_key, league_key, team_key, park_key", season="year_key"),
        _seasonal("managers", "year_id, team_id, inseason", **_PTL),
        _seasonal("managers_half", "player_id, year_id, team_id, half", **_PTL),
        _seasonal("parks", "id", season=None),
        _seasonal("people", "player_id", season=None, ddl=PEOPLE_DDL, **_P),
        _seasonal("pitching", "player_id, year_id, stint", **_PTL),
        _seasonal("pitching_post", "player_id, year_id, round", **_PTL),
        _seasonal("salaries", "year_id, team_id, player_id", ddl=SEASON_SALARIES_DDL, **_PTL),
        _seasonal("schools", "school_id", season=None),
        _seasonal("series_post", "year_id, round"),
        _seasonal("teams", "year_id, team_id", ddl=SEASON_TEAMS_DDL, **_TL),
        _seasonal("teams_franchises", "franch_id", season=None),
        _seasonal("teams_half", "year_id, team_id, half", **_TL),
    ]
}


def game_spec(name: str) -> TableSpec:
    if name not in GAME_LEVEL:
        raise ValueError(f"unknown game-level table {name!r}; valid tables: {', '.join(sorted(GAME_LEVEL))}")
    return GAME_LEVEL[name]


def season_spec(name: str) -> TableSpec:
    if name not in SEASON_LEVEL:
        raise ValueError(f"unknown season-level table {name!r}; valid tables: {', '.join(sorted(SEASON_LEVEL))}")
    return SEASON_LEVEL[name]


def ddl_from_columns(columns: list[tuple[str, str]]) -> str:
    """DDL for catalog columns given as (name, catalog type) pairs."""
    return ", ".join(f"`{n}` {spark_type(t)}" for n, t in columns)


def declared_columns(spec: TableSpec) -> list[tuple[str, str]]:
    """(name, catalog type) pairs of a table's declared schema."""
    out = []
    for f in spec.schema.fields:
        out.append((f.name, catalog_type(f.dataType.simpleString())))
    return out
