"""Wall-clock parsing and elapsed-time arithmetic."""

from __future__ import annotations

from datetime import datetime


from marketlake.functions.timeparse import elapsed_hours, try_parse_wall_clock, whole_days


def test_parse_accepts_only_valid_wall_clock_text(spark):
    cases = {
        "2017-01-31 23:00:00": datetime(2017, 1, 31, 23, 0, 0),
        "2016-02-29 12:00:00": datetime(2016, 2, 29, 12, 0, 0),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30, 0),
        "2017-02-29 12:00:00": None,
        "2017-02-30 00:00:00": None,
        "2017-01-01 24:00:00": None,
        "2017-01-01 10:00:60": None,
        "2017-1-01 10:00:00": None,
        " 2017-01-01 10:00:00": None,
        "2017-01-01T10:00:00": None,
        "2018-03-04T10:11:12Z": None,
        "01/02/2018": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", try_parse_wall_clock("t").alias("p")).collect()}
    assert got == cases


def test_elapsed_time_truncates_toward_zero_and_ignores_zones(spark):
    rows = [("2017-01-31 23:00:00", "2017-02-01 01:00:00", 0, 2.0),
            ("2017-02-10 10:00:00", "2017-02-15 09:59:59", 4, 119.99972222222222),
            ("2017-04-03 00:00:00", "2017-04-01 12:00:00", -1, -36.0),
            ("2017-10-15 00:30:00", "2017-10-16 00:45:00", 1, 24.25)]
    df = spark.createDataFrame([r[:2] for r in rows], "a string, b string").select(
        whole_days(try_parse_wall_clock("a"), try_parse_wall_clock("b")).alias("d"),
        elapsed_hours(try_parse_wall_clock("a"), try_parse_wall_clock("b")).alias("h"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [(r.d, round(r.h, 9)) for r in df.collect()]
            assert got == [(r[2], round(r[3], 9)) for r in rows]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
