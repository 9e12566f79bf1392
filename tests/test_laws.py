"""Jobs without a single fixed result, checked by their laws and round trips
on a scale folder."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from clickstats.plans import streams, tables
from clickstats.streaming import jobs


@pytest.fixture(scope="module")
def folder():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.01")


def _multiset(rows):
    out = {}
    for r in rows:
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out


def test_sample_is_a_repeatable_bounded_sub_multiset(spark, folder):
    lines = spark.read.parquet(folder + "/access_lines.parquet")
    n, f = lines.count(), 0.01
    a = tables.sample_rows(spark, folder, f, seed=7)
    b = tables.sample_rows(spark, folder, f, seed=7)
    ka = a.count()
    assert abs(ka - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert _multiset(a.collect()) == _multiset(b.collect())
    whole = _multiset(lines.collect())
    assert all(whole.get(k, 0) >= c for k, c in _multiset(a.collect()).items())


def test_limit_is_a_sub_multiset(spark, folder):
    got = tables.limit_rows(spark, folder, 10).collect()
    whole = _multiset(spark.read.parquet(folder + "/student_lines.parquet").select("value").collect())
    assert len(got) == 10
    assert all(whole.get(k, 0) >= c for k, c in _multiset(got).items())


def test_repartition_keeps_content_in_n_files(spark, folder):
    out = tables.repartition_rows(spark, folder, 8)
    assert _multiset(out.collect()) == _multiset(spark.read.parquet(folder + "/access_lines.parquet").collect())
    files = out.select(F.input_file_name().alias("f")).groupBy("f").count().collect()
    assert len(files) == 8 and all(r["count"] > 0 for r in files)


def test_sort_within_partitions_clusters_devices(spark, folder):
    out = tables.sort_within_partitions(spark, folder, 8)
    rows = out.select("device", "event_time", F.spark_partition_id().alias("p")).collect()
    assert len(rows) == spark.read.parquet(folder + "/device_events.parquet").count()
    homes = {}
    for r in rows:
        homes.setdefault(r["device"], set()).add(r["p"])
    assert all(len(p) == 1 for p in homes.values())
    by_part = {}
    for r in rows:
        by_part.setdefault(r["p"], []).append((r["device"], r["event_time"]))
    assert all(v == sorted(v) for v in by_part.values())


def test_partition_summary_adds_up(spark, folder):
    out = tables.map_partitions(spark, folder).collect()
    lines = spark.read.parquet(folder + "/access_lines.parquet")
    total = lines.agg(F.count(F.lit(1)), F.sum(F.length("value"))).first()
    assert sum(r["lines"] for r in out) == total[0]
    assert sum(r["chars"] for r in out) == total[1]


def test_device_records_round_trip(spark, folder):
    records = streams.topic_write_records(spark, folder).collect()
    events = spark.read.parquet(folder + "/device_events.parquet").collect()
    assert len(records) == len(events)
    got = sorted((bytes(r["key"]).decode(), json.loads(bytes(r["value"]).decode())["guid"]) for r in records)
    assert got == sorted((e["device"], e["guid"]) for e in events)
    sample = json.loads(bytes(records[0]["value"]).decode())
    assert sample["event_time"].endswith("Z") and "." in sample["event_time"]


def test_log_records_round_trip(spark, folder):
    got = sorted(bytes(r["value"]).decode() for r in streams.log_forward_topic(spark, folder).collect())
    want = sorted(r["value"] for r in spark.read.parquet(folder + "/access_lines.parquet").collect())
    assert got == want


def test_stream_join_refuses_right_side(spark, folder):
    lines = spark.read.parquet(folder + "/formatted_lines.parquet")
    from clickstats.plans.access import load_lookup

    with pytest.raises(ValueError):
        jobs.lines_with_city(lines, load_lookup(spark, folder), "right")
    inner = jobs.lines_with_city(lines, load_lookup(spark, folder), "inner")
    left = jobs.lines_with_city(lines, load_lookup(spark, folder), "left")
    assert inner.count() == left.where(F.col("city").isNotNull()).count()


def test_assigned_partitions_narrow_the_records(spark, folder):
    out = streams.topic_read_decode(spark, folder, partitions={"weblog": [0, 1]})
    got = out.select("topic", "partition").distinct().collect()
    assert got and all(r["topic"] == "weblog" and r["partition"] in (0, 1) for r in got)
    want = spark.read.parquet(folder + "/topic_records.parquet").where(
        "topic = 'weblog' AND partition IN (0, 1)").count()
    assert out.count() == want


def test_sql_report_binds_the_day(spark, folder):
    from clickstats.plans import access

    # A made-up day value shaped like an injection attempt.
    assert access.video_views_top_sql(spark, folder, day="2024' OR '1'='1").count() == 0
    a = [tuple(r) for r in access.video_views_top_sql(spark, folder).collect()]
    b = [tuple(r) for r in access.video_views_top(spark, folder).collect()]
    assert a == b and len(a) > 0
    assert sum(r[2] for r in a) == access.clean_hits(spark, folder, ["20240310"]).where(
        "cmsType = 'video'").count()


def test_session_chunks_do_not_change_sessions(spark, folder):
    by_hour = _multiset(streams.stream_ip_sessions(spark, folder, chunk="hour").collect())
    assert by_hour == _multiset(streams.stream_ip_sessions(spark, folder, chunk="minute").collect())
    assert by_hour == _multiset(streams.stream_ip_sessions(spark, folder, chunk="day").collect())


def test_all_day_reports_agree_with_one_day_reports(spark, folder):
    from clickstats.plans import access

    day = "20240310"
    every = access.video_reports_all_days(spark, folder).where(F.col("day") == day)
    totals = {(r["cmsId"], r["day_times"]) for r in every.select("cmsId", "day_times").collect()}
    views = {(r["cmsId"], r["times"]) for r in access.video_views_top(spark, folder, day).collect()}
    assert totals == views
    top3 = _multiset(every.where("city_rank <= 3").select("day", "city", "cmsId", "times", "city_rank").collect())
    assert top3 == _multiset(access.video_city_top3(spark, folder, day).collect())
    traffic = {(r["cmsId"], r["day_traffic"]) for r in every.select("cmsId", "day_traffic").collect()}
    assert traffic == {(r["cmsId"], r["trafficSum"]) for r in access.video_traffic_top(spark, folder, day).collect()}


def test_load_counts_balance(spark, folder):
    from clickstats.plans import access

    rows = access.clean_load_counts(spark, folder).collect()
    first = rows[0]
    assert first["lines_read"] == first["lines_dropped"] + sum(r["rows_written"] for r in rows)
    assert first["sentinel_rows"] == sum(r["rows_written"] for r in rows if r["day"] == "")
    assert first["lines_read"] == spark.read.parquet(folder + "/formatted_lines.parquet").count()


def test_chart_series_shares_sum_to_one(spark, folder):
    rows = tables.report_chart_series(spark, folder).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    series = {r["series"] for r in rows}
    assert len(series) == 1
    assert [p["name"] for p in json.loads(series.pop())] == [r["name"] for r in sorted(rows, key=lambda r: r["rank"])]


def test_forecast_beats_the_day_before(spark, medium):
    from clickstats.plans import access, insights

    found = {x["cmsId"]: x for x in insights.video_views_forecast(spark, medium, "20240314").collect()}
    views = {(x["day"], x["cmsId"]): x["count"] for x in access.clean_hits(spark, medium).where(
        "cmsType = 'video' AND day != '19700101'").groupBy("day", "cmsId").count().collect()}
    assert found.keys() == {video for day, video in views if day < "20240314"}
    assert all(x["views"] == views.get(("20240314", v), 0) and 0 <= x["forecast"] < float("inf") for v, x in found.items())
    error = lambda forecast: sum((forecast(v) - x["views"]) ** 2 for v, x in found.items())
    assert error(lambda v: found[v]["forecast"]) < error(lambda v: views.get(("20240313", v), 0))
    assert insights.video_views_forecast(spark, medium, "20240229").isEmpty()
    second = insights.video_views_forecast(spark, medium, "20240302")  # nothing to learn from yet
    assert all(x["forecast"] == views["20240301", x["cmsId"]] for x in second.collect())
