"""Plan shape: the log pipeline stays in the JVM with hash joins, and day
reports prune partitions and columns at the scan."""

from __future__ import annotations

import os

from clickstats.operators import logs
from clickstats.plans import access, tables
from clickstats.session import new_run_dir
from clickstats.sources.growing import GrowingTable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipeline_has_no_python_and_no_nested_loop(spark):
    from conftest import data_root

    folder = os.path.join(data_root(), "sf0.01")
    plan = _plan(logs.ingest_raw(access.raw_lines(spark, folder), access.load_lookup(spark, folder)))
    for bad in ("EvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_day_report_prunes_partitions_and_columns(spark):
    from conftest import data_root

    folder = os.path.join(data_root(), "sf0.01")
    plan = _plan(access.video_views_top(spark, folder, day="20240310"))
    assert "PartitionFilters: [isnotnull(day" in plan and "20240310" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "url" not in scan.split("]")[0] and "cmsId" in scan


def test_top_n_per_device_limits_before_the_shuffle(spark):
    from conftest import data_root

    plan = _plan(tables.device_top_signals(spark, os.path.join(data_root(), "sf0.01")))
    assert "WindowGroupLimit" in plan


def test_partition_summary_makes_no_text_objects(spark, small):
    """Lines stay in Arrow's memory, so a worker's memory doesn't grow with its partition."""
    plan = tables.map_partitions(spark, small)._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "MapInPandas" not in plan


def test_new_clean_table_parses_lines_where_they_are_read(spark, small, monkeypatch):
    """A table without files has none to leave out, so the log isn't shuffled before it is parsed."""
    plans, write = [], GrowingTable.write_part
    monkeypatch.setattr(GrowingTable, "write_part", lambda self, hits, part: plans.append(_plan(hits)) or write(self, hits, part))
    lines, lookup = access.raw_lines(spark, small), access.load_lookup(spark, small)
    table = GrowingTable(spark, new_run_dir(spark, "unshuffled"))
    assert table.take_in(lines, lookup) and not table.take_in(lines, lookup)
    assert len(plans) == 1 and "LeftAnti" not in plans[0] and "Exchange hashpartitioning" not in plans[0]
