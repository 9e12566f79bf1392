"""Jobs that go on from what earlier runs have stored: after new input, late rows, failures and restarts.

The log lines, readings and records are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from clickstats.operators import logs
from clickstats.plans import access
from clickstats.session import new_run_dir
from clickstats.sources import intake
from clickstats.sources.growing import GrowingTable, load_history
from clickstats.streaming import jobs
from clickstats.streaming.outages import OnlinePeriods, reading_times
from clickstats.streaming.sinks import CURRENT_WATERMARK_FOR_LATE_ROWS, run_available, run_to_parquet, start, stop_between_batches

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def line(time: datetime, video: int, size: int = 10) -> str:
    local = time.astimezone(timezone(timedelta(hours=8))).strftime("%d/%b/%Y:%H:%M:%S +0800")
    return f'10.0.0.1 - - [{local}] "GET /x?uid=1 HTTP/1.1" 200 {size} "www.site.test" "http://www.site.test/video/{video}" "agent" "-" up 200 0.1'


class Arrivals:
    """A folder where each call leaves one more file for a stream to find."""

    def __init__(self, spark, schema: str):
        self.spark, self.schema, self.path, self.files = spark, schema, new_run_dir(spark, "arrivals").removeprefix("file:"), 0
        os.makedirs(self.path)

    def add(self, rows: list[tuple]) -> None:
        made = new_run_dir(self.spark, "arrival").removeprefix("file:")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(made)
        file = next(x for x in os.listdir(made) if x.endswith(".parquet"))
        self.files += 1
        os.utime(f"{made}/{file}", (1_700_000_000 + self.files,) * 2)
        os.rename(f"{made}/{file}", f"{self.path}/{self.files:04d}.parquet")

    def stream(self):
        return self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).parquet(self.path)


# ------------------------------------------------------------ clean table

@pytest.fixture
def log_folder(spark, small):
    """A folder whose access log is stored as several files."""
    folder = new_run_dir(spark, "log_folder").removeprefix("file:")
    spark.read.parquet(small + "/ip_cities.parquet").write.parquet(folder + "/ip_cities.parquet")
    return folder


def add_log(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, "value string, file_name string").coalesce(1).write.mode("append").parquet(folder + "/access_lines.parquet")


def test_reports_parse_only_new_log_files(spark, log_folder, monkeypatch):
    parsed = []
    ingest = logs.ingest_raw
    monkeypatch.setattr(logs, "ingest_raw", lambda lines, *a, **k: parsed.append(lines.count()) or ingest(lines, *a, **k))
    views = lambda: {x["cmsId"]: x["times"] for x in access.video_views_top(spark, log_folder, "20240301").collect()}
    add_log(spark, log_folder, [(line(at(i), 1), "a") for i in range(5)] + [("short", "a")])
    assert views() == {1: 5} and parsed == [6]
    assert views() == {1: 5} and parsed == [6]
    before = access.clean_table(spark, log_folder)
    add_log(spark, log_folder, [(line(at(i), 2), "b") for i in range(3)] + [(line(at(9), 1), "b")])
    assert views() == {1: 6, 2: 3} and parsed == [6, 4]
    assert before.read().count() == 5  # what a running job reads stays as it was
    stored = [x for x in os.listdir(log_folder + "/access_lines.parquet") if x.startswith("part-")]
    os.rename(f"{log_folder}/access_lines.parquet/{stored[0]}", f"{log_folder}/removed.parquet")
    assert sum(views().values()) in (5, 4) and len(parsed) == 3  # built anew without the file


def test_failed_growth_can_be_repeated(spark, small, monkeypatch):
    lookup, path = access.load_lookup(spark, small), new_run_dir(spark, "grown")
    frame = lambda rows: spark.createDataFrame(rows, "value string, file_name string")
    first = frame([(line(at(0), 1), "e/access-2024030108.log")] * 2)
    both = first.unionByName(frame([(line(at(0), 2), "e/access-2024030208.log"), (line(at(1440), 2), "e/access-2024030208.log"),
                                    ("short", "e/access-2024030209.log")]))
    assert GrowingTable(spark, path).take_in(first, lookup)
    write = GrowingTable.write_part

    def fails(self, hits, part):
        write(self, hits, part)
        raise OSError("made up")

    with monkeypatch.context() as m:
        m.setattr(GrowingTable, "write_part", fails)
        with pytest.raises(OSError):
            GrowingTable(spark, path).take_in(both, lookup)
    assert GrowingTable(spark, path).read().count() == 2
    assert GrowingTable(spark, path).take_in(both, lookup) and not GrowingTable(spark, path).take_in(both, lookup)
    table = GrowingTable(spark, path)
    assert table.files().count() == 3 and table.read(["20240302"]).count() == 1
    assert sorted(map(tuple, load_history(table).collect())) == [
        ("20240301", "20240301", 1, 2, 2), ("20240302", "20240301", 1, 1, 3), ("20240302", "20240302", 1, 1, 1)]


def test_lines_without_a_file_name_and_repeated_lines_are_taken_in(spark, small):
    lookup, table = access.load_lookup(spark, small), GrowingTable(spark, new_run_dir(spark, "odd_files"))
    frame = lambda rows: spark.createDataFrame(rows, "value string, file_name string")
    rows = [(line(at(0), 1), None), (line(at(0), 1), "a"), (line(at(0), 1), "a"), (None, "a"), ("", "b")]
    assert not table.take_in(frame([]), lookup) and table.files().isEmpty()
    assert table.take_in(frame(rows), lookup)
    held = lambda: (sorted(str(x["file_name"]) for x in table.files().collect()), sorted(str(x["file_name"]) for x in table.read().collect()))
    assert held() == (["None", "a", "b"], ["None", "a", "a"])
    # A line without a file name can't be told from those before, so it counts as new each time.
    assert table.take_in(frame(rows), lookup)
    assert held() == (["None", "None", "a", "b"], ["None", "None", "a", "a"])


def test_each_load_reads_only_its_own_lines(spark, log_folder, monkeypatch):
    add_log(spark, log_folder, [(line(at(0), 1), "e/access-2024030108.log")] * 3 + [(line(at(0), 2), "no day"), ("short", "e/access-2024030308.log"),
                                (line(at(0), 1), "e/access-2024030208.log"), (line(at(1440), 1), "e/access-2024030208.log")])
    plans, take_in = [], GrowingTable.take_in
    monkeypatch.setattr(GrowingTable, "take_in", lambda self, lines, *a: plans.append(
        lines._jdf.queryExecution().executedPlan().toString()) or take_in(self, lines, *a))
    assert sorted(map(tuple, access.clean_table_grow(spark, log_folder).collect())) == [
        ("", "20240301", 1, 1, 1), ("20240301", "20240301", 1, 3, 4), ("20240302", "20240301", 1, 1, 5), ("20240302", "20240302", 1, 1, 1)]
    assert len(plans) == 4 and all("PartitionFilters: [(coalesce(load_day" in x for x in plans)


# ---------------------------------------------------------------- streams

def test_late_reading_joins_two_periods(spark):
    arrivals, base = Arrivals(spark, jobs.DEVICE_SCHEMA), new_run_dir(spark, "periods")
    periods = OnlinePeriods(base + "/state", "60 minutes")
    reading = lambda guid, minute, device="d": (guid, device, "t", 1.0, at(minute), at(minute))

    def run():
        run_available(reading_times(arrivals.stream()).writeStream.outputMode("update").foreachBatch(periods.write_batch), base + "/ck")
        return [(x["device"], x["online_from"], x["online_to"], x["readings"], x["silent_since"])
                for x in periods.outages(spark).orderBy("device", "online_from").collect()]

    naive = lambda minute: None if minute is None else at(minute).astimezone().replace(tzinfo=None)
    rows = lambda *found: [("d" if len(x) == 4 else x[4], naive(x[0]), naive(x[1]), x[2], naive(x[3])) for x in found]
    arrivals.add([reading("a", 0), reading("b", 60), reading("b", 60), reading("c", 200)])
    assert run() == rows((0, 60, 2, None), (200, 200, 1, 60))
    arrivals.add([reading("c", 200), reading("a", 0)])  # sent again
    arrivals.add([reading("e", 500, "other"), reading("f", 260.5), reading("a", 210)])  # an id again, later
    assert run() == rows((0, 60, 2, None), (200, 260.5, 3, 60), (500, 500, 1, None, "other"))
    arrivals.add([reading("g", 140), reading("h", 100)])  # joins them; the id counts once now
    assert run() == rows((0, 260.5, 6, None), (500, 500, 1, None, "other"))
    # A batch that runs again starts from the periods before it.
    last = periods.periods.last(spark)
    again = spark.createDataFrame([("d", "x", [{"event_time": at(300), "batch": at(0)}])],
                                  "device string, guid string, seen array<struct<event_time: timestamp, batch: timestamp>>")
    for _ in range(2):
        periods.write_batch(again, last + 1)
        assert [x["readings"] for x in periods.outages(spark).where("device = 'd'").collect()] == [7]


def test_silence_is_noticed_without_a_new_reading(spark):
    arrivals, base = Arrivals(spark, jobs.DEVICE_SCHEMA), new_run_dir(spark, "silent")
    reading = lambda device, minute: ("g", device, None, None, at(-minute), at(minute))

    def run():
        run_to_parquet(jobs.silences(arrivals.stream(), "60 minutes"), base + "/out", base + "/ck")
        found = spark.read.schema("device string, silent_since timestamp, readings long").parquet(base + "/out")
        return sorted((x["device"], round((x["silent_since"].astimezone() - START).total_seconds() / 60), x["readings"]) for x in found.collect())

    arrivals.add([reading("a", 0), reading("a", 10), reading("b", 0), reading("b", 60)])
    assert run() == []
    arrivals.add([reading("b", 70)])
    assert run() == []  # exactly an hour since a's last
    arrivals.add([reading("b", 71)])
    assert run() == [("a", 10, 2)]
    arrivals.add([reading("a", 72), reading("b", 131)])
    arrivals.add([reading("b", 300)])
    assert run() == [("a", 10, 2), ("a", 72, 1), ("b", 131, 5)]


def test_windows_come_once_when_they_close(spark):
    arrivals, checkpoint, table = Arrivals(spark, "value string"), new_run_dir(spark, "traffic"), "closed_windows"
    hits = lambda *minutes: [(line(at(m), 1, 5),) for m in minutes]

    def begin(interval=None):
        stream = jobs.window_traffic(logs.ingest_raw(arrivals.stream(), None))
        return start(stream.writeStream.outputMode("append"), checkpoint, interval, table, 2, CURRENT_WATERMARK_FOR_LATE_ROWS)

    def published():
        other = spark.newSession()
        return sorted((round((x["window_start"].astimezone() - START).total_seconds() / 60), x["cmsType"], x["hits"], x["traffic"])
                      for x in other.table(table).collect())

    arrivals.add(hits(1, 2, 15))
    begin().awaitTermination()
    assert published() == []
    arrivals.add(hits(3, 19.99, 20))  # the first window is still open, and closes with this batch
    begin().awaitTermination()
    assert published() == [(0, "video", 3, 15)]
    running = begin("100 milliseconds")
    arrivals.add(hits(4, 31))  # too late for the first window
    running.processAllAvailable()
    arrivals.add(hits(45))
    running.processAllAvailable()
    stop_between_batches(running)
    assert not running.isActive
    begin().awaitTermination()
    assert published() == [(0, "video", 3, 15), (10, "video", 2, 10), (20, "video", 1, 5)]


def test_intake_goes_on_from_stored_offsets(spark, monkeypatch):
    minute = lambda day, n: at(1440 * day + n)
    rows = [("a", 0, 0, minute(0, 1)), ("a", 0, 1, minute(2, 0)), ("a", 0, 2, minute(0, 2)), ("a", 0, 3, minute(3, 0)),
            ("a", 1, 0, minute(0, 0)), ("b", 0, 0, minute(1, 0))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp").selectExpr(
        "*", "CAST(NULL AS BINARY) AS key", "encode(string(offset), 'UTF-8') AS value")
    offsets = intake.daily_offsets(records)
    ends = lambda day, *chosen: {p: intake.end_offset(offsets[p], day) for p in chosen}
    assert ends("20240301", *offsets) == {("a", 0): 1, ("a", 1): 1, ("b", 0): 0}
    store = intake.TopicStore(spark, new_run_dir(spark, "intake"))
    stored = lambda: sorted((x["topic"], x["partition"], x["offset"], x["run_day"]) for x in store.records().collect())
    assert stored() == []
    store.take(records, ends("20240301", ("a", 0)), "20240301")
    write = intake.TopicStore.store_records

    def fails(self, found, run):
        write(self, found, run)
        raise OSError("made up")

    with monkeypatch.context() as m:
        m.setattr(intake.TopicStore, "store_records", fails)
        with pytest.raises(OSError):
            store.take(records, ends("20240303", *offsets), "20240303")
    assert stored() == [("a", 0, 0, "20240301")]
    store.take(records, ends("20240303", ("a", 0), ("b", 0)), "20240303")
    store.take(records, ends("20240304", ("a", 0), ("a", 1)), "20240304")
    store.take(records, ends("20240304", *offsets), "20240304")
    assert stored() == [("a", 0, 0, "20240301"), ("a", 0, 1, "20240303"), ("a", 0, 2, "20240303"), ("a", 0, 3, "20240304"),
                        ("a", 1, 0, "20240304"), ("b", 0, 0, "20240303")]
