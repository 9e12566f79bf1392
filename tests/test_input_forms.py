"""Inputs in the forms that storage and upstream jobs give them."""

from __future__ import annotations

import math
import os
from itertools import groupby

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickstats.functions.ip import ipv4_number
from clickstats.functions.text import int_or_null
from clickstats.operators.reports import published_top_all
from clickstats.operators.udfs import ip_numbers
from clickstats.plans import streams
from clickstats.session import file_identity
from clickstats.sources import topics
from clickstats.sources.records import parse_members

EVENTS = "guid string, device string, device_type string, signal double, event_time timestamp, arrival_time timestamp"


@pytest.fixture(scope="module")
def split_tables(spark, small, tmp_path_factory):
    """The stream tables, each as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("device_events", "word_lines", "topic_records", "formatted_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    os.symlink(f"{small}/ip_cities.parquet", f"{folder}/ip_cities.parquet")
    return folder


@pytest.mark.parametrize("job", [
    "stream_device_filter", "stream_word_count", "stream_batch_word_count", "stream_running_agg", "stream_sql_total",
    "stream_tumbling_counts", "stream_sliding_counts", "stream_device_state", "stream_live_table", "stream_hits_city",
    "topic_read_decode", "topic_log_clean"])
def test_streams_read_tables_of_many_files(spark, small, split_tables, job):
    whole, parts = (getattr(streams, job)(spark, folder) for folder in (small, split_tables))
    near = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    assert not whole.isEmpty()
    assert near(whole).exceptAll(near(parts)).isEmpty() and near(parts).exceptAll(near(whole)).isEmpty()


def test_stream_of_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        streams.devices(spark, str(tmp_path))


def test_latest_reading_keeps_nan_and_null_apart(spark, tmp_path):
    at = lambda m: f"2024-03-01 00:{m:02}:00"
    readings = [("a", "x", "t", 1.0, at(1), at(1)), ("b", "x", "t", math.nan, at(2), at(2)), ("c", "y", "t", None, at(1), at(1)),
                ("d", "z", "t", math.inf, at(1), at(1))]
    rows = spark.createDataFrame(readings, EVENTS.replace("timestamp", "string"))
    rows.select(*[F.col(c).cast("timestamp") if c.endswith("time") else F.col(c) for c in rows.columns]).write.parquet(
        f"{tmp_path}/device_events.parquet")
    latest = {x.device: x.last_signal for x in streams.stream_device_state(spark, str(tmp_path)).collect()}
    assert math.isnan(latest["x"]) and latest["y"] is None and latest["z"] == math.inf


def test_records_of_a_key_keep_their_order(spark, tmp_path):
    lines = spark.range(5000).select(
        F.concat(F.lit("edge"), F.col("id") % 3, F.lit("/access-"), F.lpad((F.col("id") * 37 % 5000).cast("string"), 5, "0")).alias("file_name"),
        F.lpad((F.col("id") * 37 % 5000).cast("string"), 5, "0").alias("value")).repartition(13)
    found = topics.write_records(topics.log_records(lines), f"{tmp_path}/topic", partitions=2).collect()
    assert len(found) == 5000
    for _, records in groupby(sorted(found, key=lambda r: bytes(r.key)), key=lambda r: bytes(r.key)):
        values = [bytes(r.value) for r in records]
        assert values == sorted(values)


def test_malformed_members_keep_their_text(spark):
    lines = ['{"id": 2, "name": "A"}', ' {"id": 4} ', "", "  ", '{"id": 2} trailing', '{"id": 6', "[1]", None]
    found = parse_members(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [x.id for x in found] == [2, 4, None, None, None, None, None, None]
    assert [x._corrupt_record for x in found] == [None, None, *lines[2:]]


def test_line_ends_are_not_part_of_numbers_or_addresses(spark):
    rows = spark.createDataFrame([("12", "1.2.3.4"), ("12\r", "1.2.3.4\r"), ("12\n", "1.2.3.4\n")], "n string, ip string")
    found = rows.select(int_or_null(F.col("n")), ipv4_number(F.col("ip"))).collect()
    assert [tuple(x) for x in found] == [(12, 16909060), (None, None), (None, None)]
    assert ip_numbers(rows.toPandas()["ip"]).isna().tolist() == [False, True, True]


def test_top_rows_over_all_days(spark, small):
    views = spark.read.parquet(f"{small}/published_views.parquet")
    ordered = sorted(views.collect(), key=lambda x: (-x.times, x.day, x.cms_id, x.id))[:7]
    found = published_top_all(views, 7).collect()
    assert [(x.rank, x.id) for x in found] == [(i, x.id) for i, x in enumerate(ordered, 1)]


def test_inputs_are_told_apart_by_what_they_hold(spark, tmp_path):
    path = f"{tmp_path}/t"
    spark.range(10).write.parquet(path)
    before = file_identity(spark, path)
    assert before == file_identity(spark, path)
    spark.range(1).write.mode("append").parquet(path)
    assert file_identity(spark, path) != before and file_identity(spark, path + "x") == "missing"
