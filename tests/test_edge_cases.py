"""Edge cases of the parsing rules and brute-force checks, on small rows built
here.  The log lines and records below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstats.functions.ip import ipv4_number
from clickstats.functions.text import split_keep_inner
from clickstats.operators import geo, logs, reports
from clickstats.operators.sessions import ip_sessions
from clickstats.operators.udfs import ip_numbers
from clickstats.sources.records import parse_members, parse_students

PREFIX = "http://www.site.test/"


def line(time="[10/Nov/2016:00:01:02 +0800]", url="http://www.site.test/video/4500", ip="10.0.0.1",
         traffic="813"):
    d, z = time.split(" ") if " " in time else (time, "")
    return f'{ip} - - {d} {z} "GET /api HTTP/1.1" 200 {traffic} "www.site.test" "{url}" "agent" "-"'


def test_split_keeps_inner_and_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("   ",), (" a",), ("x  \r",), (None,)], "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", " ")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["x", "", "\r"], None]


def test_ipv4_numbers_spark_and_pandas_agree(spark):
    ips = ["10.0.0.1", "255.255.255.255", "300.1.1.1", "1.2.3", "::1", "", "01.2.3.4", None]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    spark_nums = [r[0] for r in df.select(ipv4_number(F.col("ip"))).collect()]
    assert spark_nums == [167772161, 4294967295, None, None, None, None, 16909060, None]
    import pandas as pd

    pandas_nums = ip_numbers(pd.Series(ips, dtype="object")).tolist()
    assert [None if pd.isna(x) else int(x) for x in pandas_nums] == spark_nums


def test_format_time_zone_and_failures(spark):
    rows = [(line(),), (line(time="[10/Nov/2016:00:01:02 +0000]"),), (line(time="[bad time]"),),
            (line(time="[31/Nov/2016:00:01:02 +0800]"),), ("too short line",)]
    df = spark.createDataFrame(rows, "value string")
    got = logs.format_fields(df).select("accepted", "time", "url", "traffic", "ip").collect()
    assert got[0] == (True, "2016-11-10 00:01:02", "http://www.site.test/video/4500", "813", "10.0.0.1")
    assert got[1]["time"] == "2016-11-10 08:01:02"
    assert got[2]["time"] == "1970-01-01 08:00:00"
    assert got[3]["time"] == "1970-01-01 08:00:00"
    assert got[4]["accepted"] is False
    utc = logs.format_fields(df, zone="+00:00").collect()[0]
    assert utc["time"] == "2016-11-09 16:01:02"


@pytest.fixture()
def lookup(spark):
    ranges = spark.createDataFrame([(167772160, 167772415, "Alpha ", "R1"), (167837696, 168034303, "", "R2")],
                                   "ip_start bigint, ip_end bigint, city string, region string")
    return geo.prepare_lookup(ranges)


@pytest.mark.parametrize("url,traffic,expected", [
    ("http://www.site.test/video/4500", "100", ("video", 4500)),
    ("http://www.site.test/code/1852", "100", ("code", 1852)),
    ("http://www.site.test/video/4500/0", "100", ("video", 4500)),
    ("http://www.site.test/", "100", ("", 0)),
    ("http://www.site.test/video/", "100", ("", 0)),
    ("http://www.site.test/video/4500?t=1", "100", "sentinel"),
    ("http://www.site.test/course/list", "100", "sentinel"),
    ("http://www.site.test/video/4500", " 100", "sentinel"),
    ("http://www.site.test/video/4500", "-", "sentinel"),
    ("http://short/x", "100", "sentinel"),
])
def test_clean_rules(spark, lookup, url, traffic, expected):
    value = "\t".join(["2016-11-10 00:01:02", url, traffic, "10.0.0.1"])
    df = spark.createDataFrame([(value,)], "value string")
    row = logs.clean_formatted(df, lookup).collect()[0]
    if expected == "sentinel":
        assert tuple(row) == ("", "", 0, 0, "", "", "", "")
    else:
        assert (row["cmsType"], row["cmsId"]) == expected
        assert row["day"] == "20161110" and row["city"] == "Alpha "


def test_city_lookup_keeps_every_row(spark, lookup):
    vals = ["2016-11-10 00:01:02\thttp://www.site.test/video/1\t1\t" + ip
            for ip in ["10.0.0.1", "10.1.0.1", "10.9.0.1", "300.1.1.1", "::1"]]
    out = logs.clean_formatted(spark.createDataFrame([(v,) for v in vals], "value string"), lookup)
    assert [r["city"] for r in out.collect()] == ["Alpha ", "", "unknown", "unknown", "unknown"]


def test_overlapping_ranges_are_refused(spark):
    ranges = spark.createDataFrame([(0, 100, "a"), (50, 150, "b")], "ip_start bigint, ip_end bigint, city string")
    with pytest.raises(geo.OverlappingRangesError):
        geo.prepare_lookup(ranges)


def test_valid_filter_is_idempotent(spark):
    rows = [("a\thttp://www.site.test/video/1\t1\t1.1.1.1",), ("a\thttp://www.site.test/video/1\t1\t",),
            ("",), ("a\tshort\t1\t1.1.1.1",)]
    df = spark.createDataFrame(rows, "value string")
    once = logs.valid_lines(df)
    assert [r[0] for r in once.collect()] == [rows[0][0]]
    assert logs.valid_lines(once).count() == 1


def test_students_keep_text_exactly(spark):
    rows = [("1|Ann |555|a@x",), ("2|NULL|555|",), ("x|Bad|1|e",), ("3|Only",), ("",), ("4||5|e|extra",)]
    got = parse_students(spark.createDataFrame(rows, "value string")).collect()
    assert [tuple(r) for r in got] == [(1, "Ann ", "555", "a@x"), (2, "NULL", "555", ""), (4, "", "5", "e")]


def test_members_malformed_lines_stay_visible(spark):
    rows = [('{"id": 2, "name": "Rhea", "age": "57", "salary": 2400}',), ('{"id": 4, "name": "L", "age": 10',),
            ('  {"id": 6, "age": 17}',), ("[1,2]",)]
    got = parse_members(spark.createDataFrame(rows, "value string")).collect()
    assert got[0]["age"] == "57" and got[0]["_corrupt_record"] is None
    assert got[1]["_corrupt_record"] == rows[1][0] and got[1]["id"] is None
    assert got[2]["id"] == 6 and got[2]["age"] == "17"
    assert got[3]["_corrupt_record"] == "[1,2]"


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2024, 3, 1, 10, 0, 0)
    offsets = [0, 10, 40, 70, 101, 200]  # minutes; 30 exactly apart share a session
    rows = [("1.1.1.1", "video", i % 2, (base + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"))
            for i, m in enumerate(offsets)]
    hits = spark.createDataFrame(rows, "ip string, cmsType string, cmsId bigint, time string")
    got = sorted((r["session_start"], r["session_end"], r["hits"], r["videos"])
                 for r in ip_sessions(hits, "30 minutes").collect())
    sessions, cur = [], [offsets[0]]
    for m in offsets[1:]:
        if m - cur[-1] > 30:
            sessions.append(cur)
            cur = [m]
        else:
            cur.append(m)
    sessions.append(cur)
    # Times are +08:00 wall-clock text, so instants are eight hours earlier in UTC.
    utc_base = base - dt.timedelta(hours=8)
    assert [(g[0], g[-1] + 30, len(g)) for g in sessions] == [
        (int((s - utc_base).total_seconds() // 60), int((e - utc_base).total_seconds() // 60), h)
        for s, e, h, _ in got]


def test_published_top_breaks_ties(spark):
    views = spark.createDataFrame([(1, "d", 5, 9), (2, "d", 4, 9), (3, "d", 4, 9), (4, "d", 6, 1), (5, "e", 1, 99)],
                                  "id bigint, day string, cms_id bigint, times bigint")
    got = [(r["rank"], r["id"]) for r in reports.published_top(views, "d", 3).collect()]
    assert sorted(got) == [(1, 2), (2, 3), (3, 1)]
    chart = reports.chart_series(reports.published_top(views, "d", 5)).collect()
    assert abs(sum(r["share"] for r in chart) - 1.0) < 1e-9
    assert len({r["series"] for r in chart}) == 1


def test_ingest_counts_add_up(spark, tmp_path):
    from clickstats.plans.access import run_ingest

    rows = [(line(), "f"), (line(url="http://www.site.test/video/1?t=2"), "f"), ("short line", "f"),
            (line(ip=""), "f")]
    lines = spark.createDataFrame(rows, "value string, file_name string")
    ranges = spark.createDataFrame([(0, 1, "x", "r")], "ip_start bigint, ip_end bigint, city string, region string")
    run = run_ingest(spark, lines, geo.prepare_lookup(ranges), str(tmp_path / "clean"))
    c = run.counts
    assert (c["lines_read"], c["rejected"], c["accepted"]) == (4, 1, 3)
    assert c["rows_written"] == 2 and c["sentinel_rows"] == 1 and c["unknown_city"] == 1


def test_rejected_lines_are_counted(spark, small, caplog):
    import logging

    from clickstats.plans import access

    with caplog.at_level(logging.INFO, "clickstats"):
        accepted = access.access_log_format(spark, small).count()
    rejected = access.raw_lines(spark, small).count() - accepted
    assert rejected > 0 and f"{accepted} lines accepted, {rejected} rejected" in caplog.text


def test_months_in_another_case_are_unreadable(spark):
    from clickstats.functions.logtime import parse_log_time

    times = [(f"[10/{month}/2016:00:01:02 +0800]",) for month in ("Nov", "NOV", "nov", "Dez")]
    found = spark.createDataFrame(times, "raw string").select(parse_log_time(F.col("raw")).isNotNull())
    assert [x[0] for x in found.collect()] == [True, False, False, False]
