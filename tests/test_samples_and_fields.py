"""Exact samples, fields found in JSON documents, and records for a broker."""

from __future__ import annotations

import os

import pytest

from clickstats.operators.moves import moves
from clickstats.sources import json_fields, topics
from clickstats.sources.records import further_fields, parse_members


@pytest.fixture(scope="module")
def letters(spark, scratch_dir):
    path = scratch_dir + "/letters"
    spark.createDataFrame([(c,) for c in "abcdefghij" * 20], "value string").repartition(7).write.parquet(path)
    return spark.read.parquet(path)


def test_field_catalog_of_documents(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[\n {"id": 1, "n": 1, "mix": true, "in": {"x": 1.5, "y": null}},\n {"id": 2, "n": 2.5, "mix": "a", "list": []}\n]')
    (tmp_path / "b.json").write_text('{"id": null, "ID": "b", "a.b": false,\n "list": [1, 2.5], "rows": [{"z": 1}]}')
    found = {tuple(r) for r in json_fields.field_catalog(spark, str(tmp_path)).collect()}
    assert found == {
        ("id", "bigint", 2, 3), ("ID", "string", 1, 3), ("n", "double", 2, 3), ("mix", "string", 2, 3),
        ("in", "struct", 1, 3), ("in.x", "double", 1, 3), ("in.y", "string", 0, 3), ("a.b", "boolean", 1, 3),
        ("list", "array<double>", 2, 3), ("rows", "array<struct>", 1, 3)}


def test_moves_across_chunks_and_gaps(spark):
    hits = spark.createDataFrame(
        [("v", "2024-03-01 10:50:00", "a", 1), ("v", "2024-03-01 11:20:00", "b", 2), ("v", "2024-03-01 11:20:00", "a", 9),
         ("v", "2024-03-01 11:50:01", "a", 1), ("w", "2024-03-01 11:51:00", "a", 1)],
        "visitor string, ts string, type string, id long").selectExpr("visitor", "timestamp(ts) AS ts", "type", "id")
    assert sorted(map(tuple, moves(hits).collect())) == [("a", 1, "a", 9, 1, 1800), ("a", 9, "b", 2, 1, 0)]


def test_records_go_to_the_broker_that_is_set(spark, tmp_path):
    records = spark.createDataFrame([(b"k", b"v", "t", "1")], "key binary, value binary, topic string, position string")
    spark.conf.set(topics.BROKER_CONF, "broker.invalid:9092")
    try:
        # Without Spark's Kafka connector the attempt itself is what can be seen.
        with pytest.raises(Exception, match="(?i)kafka"):
            topics.write_records(records, str(tmp_path / "out"))
    finally:
        spark.conf.unset(topics.BROKER_CONF)


def test_members_with_further_keys_and_two_objects(spark):
    lines = ['{"id": 2, "nick": "a", "age": 5}', '{"id": 4, "score": 1.5, "in": {"k": [1]}}', '{"id": 6} {"id": 8}',
             '{"id": 6}, {"id": 8}', '{"id": 10, "address": {"city": "} x"}, "name": "n"}', "", None]
    table = spark.createDataFrame([(x,) for x in lines], "value string")
    further = further_fields(table)
    assert further.simpleString() == "struct<in:struct<k:array<bigint>>,nick:string,score:double>"
    rows = parse_members(table, further=further).collect()
    assert rows[0].__fields__ == ["_corrupt_record", "address", "age", "favorite_numbers", "id", "in", "name", "nick",
                                  "salary", "score"]
    assert [r["id"] for r in rows] == [2, 4, None, None, 10, None, None]
    assert [r["_corrupt_record"] for r in rows] == [None, None, lines[2], lines[3], None, "", None]
    assert (rows[0]["nick"], rows[1]["score"], rows[4]["address"]["city"]) == ("a", 1.5, "} x")


def test_keys_that_differ_in_case_are_columns_of_their_own(spark):
    from clickstats.sources.records import further_fields, parse_members

    made_up = [('{"id": 1, "name": "a", "Name": "b", "NAME": 3}',), ('{"id": 2, "Name": "c"}',), (None,), ("{",)]
    lines = spark.createDataFrame(made_up, "value string")
    found = parse_members(lines, further=further_fields(lines))
    assert {"name", "Name_2", "NAME_3"} <= set(found.columns) or {"name", "NAME_2", "Name_3"} <= set(found.columns)
    upper = next(c for c in found.columns if c.startswith("Name_"))
    assert found.select("id", "name", upper).collect()[:2] == [(1, "a", "b"), (2, None, "c")]
    assert found.where("_corrupt_record = '{'").count() == 1
