"""Quality rules on hand-built rows: unknown operands, line scores with 'x' innings, decisions, appearances."""

from __future__ import annotations

import datetime as dt
from dugout.sources import GAME_LEVEL

D = dt.date(2001, 4, 1)


def _rows(table, rows):
    schema = GAME_LEVEL[table].schema
    return [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema


def test_attendance_parsing(spark):
    from dugout.operators.games import attendance

    rows, schema = _rows("game_info", [
        dict(gid="G1", hometeam="AAA", season=2001, attendance=" 38,721 ", date=D),
        dict(gid="G2", hometeam="AAA", season=2001, attendance="", date=D),
        dict(gid="G3", hometeam="AAA", season=2001, attendance="unknown", date=D),
        dict(gid="G4", hometeam="AAA", season=2001, attendance=None, date=D),
        dict(gid="G5", hometeam="AAA", season=2001, attendance="1279", date=D),
        dict(gid="G6", hometeam="BBB", season=2001, attendance="n/a", date=D),
    ])
    got = {r.hometeam: (r.games, r.known, r.total, r.average)
           for r in attendance(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"AAA": (5, 2, 40000, 20000.0), "BBB": (1, 0, 0, None)}


def test_roster_names(spark):
    from dugout.operators.lines import rosters
    from dugout.sources import SEASON_LEVEL

    ap, ap_schema = _rows("all_players", [dict(id="aaaaa001", team="T", season=2001, g=5, g_p=0),
                                          dict(id="bbbbb001", team="T", season=2001, g=3, g_p=3),
                                          dict(id="ccccc001", team="T", season=2001, g=1, g_p=0)])
    pe_schema = SEASON_LEVEL["people"].schema
    # Names are made up for the test.
    people = [tuple(dict(player_id=p, retro_id=r, name_first=f, name_last=l).get(x.name) for x in pe_schema.fields)
              for p, r, f, l in [("zed01", "aaaaa001", "  José ", " Núñez"), ("abe01", "aaaaa001", "Abe", "A"),
                                 ("bob01", "bbbbb001", None, "Solo ")]]
    got = {r.id: (r.player_id, r.name) for r in rosters(spark.createDataFrame(ap, ap_schema),
                                                        spark.createDataFrame(people, pe_schema)).collect()}
    assert got == {"aaaaa001": ("abe01", "Abe A"), "bbbbb001": ("bob01", "Solo"), "ccccc001": (None, None)}
