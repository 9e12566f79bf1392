"""Property checks of the column functions against plain-Python statements of
their rules, on generated text (one Spark job per generated batch)."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickstats.functions.ip import ipv4_number
from clickstats.functions.text import split_keep_inner


def jvm_split(s: str, sep: str) -> list[str]:
    """Split keeping leading and inner empty pieces, dropping trailing ones;
    text without the separator (the empty text too) is one piece."""
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def ip_reference(s: str):
    m = re.fullmatch(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", s)
    if not m:
        return None
    parts = [int(x) for x in m.groups()]
    if any(p > 255 for p in parts):
        return None
    return parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]


texts = st.lists(st.text(alphabet=[" ", "\t", "a", "b", "|", "/", "\r", "é"], max_size=12), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(texts, st.sampled_from([" ", "\t", "|", "/"]))
def test_split_matches_the_jvm_rule(spark, values, sep):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", sep)).collect()]
    assert got == [jvm_split(v, sep) for v in values]


octet = st.one_of(st.integers(0, 300).map(str), st.just(""), st.just("01"), st.just("x"))
ips = st.lists(st.lists(octet, min_size=3, max_size=5).map(".".join), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(ips)
def test_ipv4_numbers_match_the_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    got = [r[0] for r in df.select(ipv4_number(F.col("ip"))).collect()]
    assert got == [ip_reference(v) for v in values]


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def time_reference(day: int, month: int, year: int, hms: tuple, zone_minutes: int, out_hours: int = 8) -> str:
    """Wall-clock text at +08:00 of a bracketed log time; epoch 0 when invalid."""
    import datetime as dt

    try:
        local = dt.datetime(year, month, day, *hms, tzinfo=dt.timezone(dt.timedelta(minutes=zone_minutes)))
    except ValueError:
        local = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    out = local.astimezone(dt.timezone(dt.timedelta(hours=out_hours)))
    return out.strftime("%Y-%m-%d %H:%M:%S")


stamps = st.lists(st.tuples(
    st.integers(1, 31), st.integers(1, 12), st.integers(1990, 2030),
    st.tuples(st.integers(0, 23), st.integers(0, 59), st.integers(0, 59)),
    st.sampled_from([480, 0, -300, 330, -720, 840]),
), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(stamps)
def test_log_times_match_the_reference(spark, values):
    from clickstats.functions.logtime import parse_log_time, wall_clock_text

    def raw(d, m, y, hms, z):
        sign = "+" if z >= 0 else "-"
        return f"[{d:02d}/{MONTHS[m - 1]}/{y}:{hms[0]:02d}:{hms[1]:02d}:{hms[2]:02d} {sign}{abs(z) // 60:02d}{abs(z) % 60:02d}]"

    df = spark.createDataFrame([(raw(*v),) for v in values], "r string")
    got = [r[0] for r in df.select(wall_clock_text(parse_log_time(F.col("r")))).collect()]
    assert got == [time_reference(*v) for v in values]
