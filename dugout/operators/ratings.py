"""Team strength ratings updated game by game (Elo).

The rating recurrence is sequential by definition: each game's update uses
the ratings left by every earlier game. The games are therefore cut, in date
order, into chunks of at most ``chunk_games`` games (a date is never split);
each chunk is sorted and scanned by one executor task, starting from the
ratings the previous chunk left. Only the rating table, one row per team,
travels between chunks; the games themselves stay on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_DDL = "team string, rating double, games bigint, last_date date"


def _chunks(day_counts: list[tuple], limit: int) -> list[tuple]:
    out, lo, n, prev = [], None, 0, None
    for day, cnt in day_counts:
        if lo is not None and n + cnt > limit:
            out.append((lo, prev))
            lo, n = None, 0
        if lo is None:
            lo = day
        n += cnt
        prev = day
    if lo is not None:
        out.append((lo, prev))
    return out


def _scan(state: dict, start: float, k: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        games = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()
        ratings = {t: v[0] for t, v in state.items()}
        played = {t: v[1] for t, v in state.items()}
        last = {t: v[2] for t, v in state.items()}
        touched = set()
        if len(games):
            games = games.sort_values(["date", "number", "gid"], kind="mergesort")
            for vis, home, vr, hr, day in zip(games["visteam"], games["hometeam"], games["vruns"], games["hruns"],
                                              games["date"]):
                rv = ratings.get(vis, start)
                rh = ratings.get(home, start)
                e = 1.0 / (1.0 + 10.0 ** ((rv - rh) / 400.0))
                s = 1.0 if hr > vr else (0.0 if hr < vr else 0.5)
                delta = k * (s - e)
                ratings[home] = rh + delta
                ratings[vis] = rv - delta
                for t in (home, vis):
                    played[t] = played.get(t, 0) + 1
                    last[t] = day
                    touched.add(t)
        rows = sorted(touched)
        yield pd.DataFrame(
            {
                "team": rows,
                "rating": [ratings[t] for t in rows],
                "games": [played[t] for t in rows],
                "last_date": [last[t] for t in rows],
            }
        )

    return run


def elo_ratings(games: DataFrame, *, start: float = 1500.0, k: float = 20.0, chunk_games: int = 500_000) -> DataFrame:
    """Rating after the last game, games played and last date, one row per team.

    ``games`` are the games to rate, with ``gid, date, number, visteam,
    hometeam, vruns, hruns``; games with a null score are skipped. Games are
    taken in order of date, number, then gid; every team starts at ``start``.
    """
    spark = games.sparkSession
    g = games.where(F.col("vruns").isNotNull() & F.col("hruns").isNotNull()).select(
        "gid", "date", "number", "visteam", "hometeam", "vruns", "hruns"
    )
    # One row per calendar day: bounded by the calendar, not by the data.
    days = [(r[0], r[1]) for r in g.groupBy("date").count().orderBy("date").collect()]
    state: dict[str, tuple] = {}
    for lo, hi in _chunks(days, chunk_games):
        part = g.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi))).repartition(1)
        for r in part.mapInPandas(_scan(dict(state), start, k), STATE_DDL).collect():
            state[r["team"]] = (r["rating"], r["games"], r["last_date"])
    rows = [(t, v[0], v[1], v[2]) for t, v in sorted(state.items())]
    return spark.createDataFrame(rows, STATE_DDL)
