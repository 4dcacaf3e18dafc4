"""The status of sources at given moments, from a log of checks."""

from __future__ import annotations

import datetime as dt

from dugout.operators.checks import log_checks, logged_checks, source_status, status_by_day
from dugout.session import fresh_output_dir


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2030, 1, day, hour, tzinfo=dt.timezone.utc)


def test_status_follows_the_log(spark):
    # Made-up releases and checks.
    releases = spark.createDataFrame(
        [("a", "a-2030-01-02", at(2), False), ("a", "a-2030-01-02-2", at(2), False), ("a", "a-2030-01-02-10", at(2), False),
         ("a", "a-2030-01-04", at(4), True), ("a", "a-2030-01-05", at(5), False), ("b", "b-2030-01-03", at(3), False)],
        "source string, tag string, built_at timestamp, withdrawn boolean")
    log = fresh_output_dir(spark, "checks")
    assert logged_checks(spark, log).count() == 0
    for day in (2, 5):
        log_checks(spark.createDataFrame([("a", at(day))], "source string, checked_at timestamp"), log)
    checks = logged_checks(spark, log)
    moments = spark.createDataFrame([("a", at(d)) for d in (1, 2, 4, 5, 12)] + [("a", at(4, 23)), ("b", at(9)), ("c", at(1))],
                                    "source string, at timestamp")
    found = {(r.source, int(r.day), int(r.hour)): (r.checked and int(r.checked), r.stale, r.latest, r.unseen)
             for r in source_status(checks, releases, moments).selectExpr(
                 "*", "day(at) AS day", "hour(at) AS hour", "day(last_checked) AS checked").collect()}
    assert found == {
        ("a", 1, 0): (None, True, None, 0), ("a", 2, 0): (2, False, "a-2030-01-02-10", 0),
        ("a", 4, 0): (2, False, "a-2030-01-02-10", 0), ("a", 4, 23): (2, False, "a-2030-01-02-10", 0),
        ("a", 5, 0): (5, False, "a-2030-01-05", 0), ("a", 12, 0): (5, True, "a-2030-01-05", 0),
        ("b", 9, 0): (None, True, None, 1), ("c", 1, 0): (None, True, None, 0)}
    assert status_by_day(checks, releases).count() == 5
    assert status_by_day(checks, releases.limit(0)).count() == 0
