"""Access-log jobs over a folder of input tables.

Each public function takes ``(spark, folder)`` plus optional parameters and
returns a DataFrame.  ``folder`` holds ``<table>.parquet`` inputs:
``access_lines`` (raw log lines), ``formatted_lines`` (tab-separated records)
and ``ip_cities`` (address ranges).  Outputs are written under the session's
shared work folder (see ``clickstats.session``).

Report jobs read the clean access table, which is kept in the work folder and
grows with the log, so each report reads only the day partitions it needs and
parses only log files that are new.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickstats.functions.ip import ipv4_number
from clickstats.functions.logtime import DEFAULT_ZONE
from clickstats.functions.text import split_all
from clickstats.operators import logs, reports
from clickstats.operators.geo import RangeLookup, prepare_lookup, with_range_value
from clickstats.session import (
    completed_builds, file_identity, new_run_dir, read_table, stable_dir, table_path, unique_name,
)
from clickstats.sources.access import (
    observed, read_clean, read_raw_lines, write_clean,
)
from clickstats.sources.growing import GrowingTable, arrival_day, load_history

DEFAULT_REPORT_DAY = "20240310"
log = logging.getLogger("clickstats")


_LOOKUPS: dict[tuple, RangeLookup] = {}


def load_lookup(spark: SparkSession, folder: str) -> RangeLookup:
    """The checked IP range lookup of ``folder``, prepared once per session and
    input version (file names, sizes and modification times)."""
    path = table_path(folder, "ip_cities")
    key = (spark.sparkContext.applicationId, id(spark), path, file_identity(spark, path))
    if key not in _LOOKUPS:
        _LOOKUPS[key] = prepare_lookup(read_table(spark, folder, "ip_cities"))
    return _LOOKUPS[key]


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_lines(spark, table_path(folder, "access_lines"))


def formatted_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_lines(spark, table_path(folder, "formatted_lines"))


# ------------------------------------------------------------ format step

def counted_format(lines: DataFrame, zone: str) -> tuple[DataFrame, Observation]:
    """``logs.format_fields`` with the numbers of accepted and rejected lines, counted when it is written."""
    return observed(
        logs.format_fields(lines, zone), "format_counts",
        accepted=F.count(F.when(F.col("accepted"), 1)),
        rejected=F.count(F.when(~F.col("accepted"), 1)),
    )


@dataclass
class FormatRun:
    text_path: str
    accepted: int
    rejected: int


def run_format(lines: DataFrame, out_path: str, zone: str = DEFAULT_ZONE) -> FormatRun:
    """Write accepted raw lines as tab-separated ``time, url, traffic, ip`` text.

    Accepted and rejected line counts are gathered during the write itself.
    """
    f, obs = counted_format(lines, zone)
    (f.where("accepted").select(logs.formatted_text().alias("value"))
     .write.mode("overwrite").text(out_path))
    m = obs.get
    log.info("formatted %s: %d lines accepted, %d rejected", out_path, m["accepted"], m["rejected"])
    return FormatRun(out_path, int(m["accepted"]), int(m["rejected"]))


def access_log_format(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Raw lines to formatted ``time, url, traffic, ip`` records, written as text.

    Returns the formatted records; short lines are rejected, not fatal, and their number
    is logged.  Each line is parsed once: the text is written from the stored records.
    """
    run_dir = new_run_dir(spark, "formatted")
    fields, counts = counted_format(raw_lines(spark, folder), zone)
    parsed = fields.where("accepted").select("time", "url", "traffic", "ip")
    parsed.write.parquet(run_dir + "/records")
    log.info("formatted %s: %d lines accepted, %d rejected", run_dir, counts.get["accepted"], counts.get["rejected"])
    records = spark.read.schema(parsed.schema).parquet(run_dir + "/records")
    records.select(logs.formatted_text().alias("value")).write.text(run_dir + "/text")
    return records


def log_time_normalize(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each raw line's bracketed time as wall-clock text in ``zone`` and epoch millis."""
    return logs.normalize_times(raw_lines(spark, folder), zone)


# ------------------------------------------------------------- clean step

@dataclass
class IngestRun:
    path: str
    counts: dict


def run_clean(spark: SparkSession, lines: DataFrame, lookup: RangeLookup, out_path: str,
              prefix: str = logs.DEFAULT_PREFIX, replace: str = "days") -> IngestRun:
    """Formatted text lines to the day-partitioned clean table, with load counts.

    Counts come from observations on the single write: lines read, lines kept
    by the filter, sentinel rows and non-sentinel rows with an unknown city.
    """
    lines, read_obs = observed(lines, "clean_read", lines_read=F.count(F.lit(1)))
    f = logs.formatted_fields(lines).where(logs.keep_line(F.col("_nfields"), F.col("_f_url")))
    clean = logs.clean_hits(f, lookup, prefix)
    clean, out_obs = observed(
        clean, "clean_written",
        rows_written=F.count(F.lit(1)),
        sentinel_rows=F.count(F.when(F.col("day") == "", 1)),
        unknown_city=F.count(F.when((F.col("day") != "") & (F.col("city") == logs.UNKNOWN_CITY), 1)),
    )
    write_clean(clean, out_path, replace)
    counts = {**read_obs.get, **out_obs.get}
    counts["lines_dropped"] = counts["lines_read"] - counts["rows_written"]
    log.info("cleaned into %s: %s", out_path, counts)
    return IngestRun(out_path, counts)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """The clean table as written: the sentinel day reads back as ''."""
    df = read_clean(spark, path)
    return df.withColumn("day", F.coalesce(F.col("day"), F.lit("")))


def access_log_clean(spark: SparkSession, folder: str, prefix: str = logs.DEFAULT_PREFIX) -> DataFrame:
    """Formatted log lines to the typed eight-column access table, stored by day."""
    run = run_clean(spark, formatted_lines(spark, folder), load_lookup(spark, folder),
                    new_run_dir(spark, "clean") + "/table", prefix)
    return read_back(spark, run.path)


def clean_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Totals gathered while writing the clean table, one row per day written.

    The global counts come from the write's observations; the per-day row
    counts from the written table's Parquet footers, not a second input pass.
    """
    run = run_clean(spark, formatted_lines(spark, folder), load_lookup(spark, folder),
                    new_run_dir(spark, "clean_counts") + "/table")
    c = run.counts
    per_day = read_back(spark, run.path).groupBy("day").agg(F.count(F.lit(1)).alias("rows_written"))
    return per_day.select(
        "day", "rows_written",
        F.lit(c["lines_read"]).cast("bigint").alias("lines_read"),
        F.lit(c["lines_dropped"]).cast("bigint").alias("lines_dropped"),
        F.lit(c["sentinel_rows"]).cast("bigint").alias("sentinel_rows"),
        F.lit(c["unknown_city"]).cast("bigint").alias("unknown_city"),
    )


def log_valid_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted lines with over three tab fields and a URL over ten characters."""
    return logs.valid_lines(formatted_lines(spark, folder)).select("value")


def log_content_extract(spark: SparkSession, folder: str, prefix: str = logs.DEFAULT_PREFIX) -> DataFrame:
    """Content type and id of each kept formatted line's URL, with a status."""
    return logs.extract_content(formatted_lines(spark, folder), prefix)


def log_ip_city(spark: SparkSession, folder: str) -> DataFrame:
    """City of each formatted line's client address; 'unknown' when none holds it."""
    fields = split_all(F.col("value"), "\t")
    hits = formatted_lines(spark, folder).where(F.size(fields) >= 4).select(
        F.get(fields, 3).alias("ip"))
    hits = hits.withColumn("ip_number", ipv4_number(F.col("ip")))
    return with_range_value(hits, F.col("ip_number"), load_lookup(spark, folder), "city",
                            missing=F.lit(logs.UNKNOWN_CITY)).select("ip", "ip_number", "city")


def log_bad_rows(spark: SparkSession, folder: str, prefix: str = logs.DEFAULT_PREFIX) -> DataFrame:
    """Quarantine: kept formatted lines that fail strict parsing, with the reason.

    Writes bad lines with reasons to a quarantine table and only good lines to
    the clean table, then returns the quarantine table.
    """
    run_dir = new_run_dir(spark, "quarantine")
    split = logs.split_good_bad(formatted_lines(spark, folder), prefix).withColumn("bad", F.col("reason").isNotNull())
    split.write.partitionBy("bad").parquet(run_dir + "/split")
    checked = spark.read.schema(split.schema).parquet(run_dir + "/split")
    write_clean(logs.clean_hits(checked.where(~F.col("bad")), load_lookup(spark, folder), prefix), run_dir + "/clean")
    checked.where("bad").select("value", "reason").write.parquet(run_dir + "/bad")
    return spark.read.schema("value STRING, reason STRING").parquet(run_dir + "/bad")


# ------------------------------------------------------------ raw to clean

def run_ingest(spark: SparkSession, lines: DataFrame, lookup: RangeLookup, out_path: str,
               zone: str = DEFAULT_ZONE, prefix: str = logs.DEFAULT_PREFIX,
               replace: str = "days") -> IngestRun:
    """Raw lines to the clean day-partitioned table in one pass, with counts."""
    f = logs.format_fields(lines, zone)
    f, fobs = observed(
        f, "ingest_format",
        lines_read=F.count(F.lit(1)),
        rejected=F.count(F.when(~F.col("accepted"), 1)),
    )
    kept = f.where("accepted").where(logs.keep_formatted(F.col("url"), F.col("ip")))
    clean = logs.clean_hits(kept, lookup, prefix, "time", "url", "traffic", "ip")
    clean, cobs = observed(
        clean, "ingest_clean",
        rows_written=F.count(F.lit(1)),
        sentinel_rows=F.count(F.when(F.col("day") == "", 1)),
        unknown_city=F.count(F.when((F.col("day") != "") & (F.col("city") == logs.UNKNOWN_CITY), 1)),
    )
    write_clean(clean, out_path, replace)
    counts = {**fobs.get, **cobs.get}
    counts["accepted"] = counts["lines_read"] - counts["rejected"]
    log.info("ingested into %s: %s", out_path, counts)
    return IngestRun(out_path, counts)


def access_log_ingest(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE,
                      prefix: str = logs.DEFAULT_PREFIX) -> DataFrame:
    """Raw access lines to the clean day-partitioned access table, end to end."""
    run = run_ingest(spark, raw_lines(spark, folder), load_lookup(spark, folder),
                     new_run_dir(spark, "ingest") + "/table", zone, prefix)
    return read_back(spark, run.path)


def clean_table(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE,
                prefix: str = logs.DEFAULT_PREFIX) -> GrowingTable:
    """The clean table of ``folder``'s raw log, kept in the work folder and grown with the log.

    If files were added to the log since it was last asked for, only they are parsed.
    If a file that it holds was changed or removed, the table is built anew; so it is for
    other address ranges.  Tables are never changed in place, so jobs that read one keep it.
    """
    log_path = table_path(folder, "access_lines")
    base = stable_dir(spark, "clean_access", table_path(folder, "ip_cities"), params=f"{zone}|{prefix}|{log_path}")
    version = hashlib.sha1(file_identity(spark, log_path).encode()).hexdigest()[:16]
    lists = completed_builds(spark, base + "/*/files")
    if current := [x for x in lists if f"-{version}-" in x]:
        return GrowingTable(spark, current[0].rpartition("/files/")[0])
    stored = F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    present = spark.read.schema("value STRING").parquet(log_path).select(
        stored.alias("file_name"), F.col("_metadata.file_path").alias("path")).distinct()
    lookup, read = load_lookup(spark, folder), lambda *paths: spark.read.schema("value STRING").parquet(
        *paths).select("value", stored.alias("file_name"))
    for path in sorted({x.rpartition("/files/")[0] for x in lists}):
        table = GrowingTable(spark, path)
        if table.files().join(present, "file_name", "left_anti").isEmpty():
            new = [x["path"] for x in present.join(table.files(), "file_name", "left_anti").select("path").collect()]
            if not new or table.take_in(read(*new), lookup, zone, prefix, version):
                return table
    table = GrowingTable(spark, f"{base}/{uuid.uuid4().hex}")
    table.take_in(read(log_path), lookup, zone, prefix, version)
    return table


def clean_hits(spark: SparkSession, folder: str, days: list[str] | None = None) -> DataFrame:
    """The clean hits of ``folder``'s raw log, of some ``days`` or all; sentinel rows have a null day."""
    return clean_table(spark, folder).read(days).drop("file_name")


def clean_table_grow(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table grown by each day's new log files, and how late lines fill up the days."""
    lines, lookup = raw_lines(spark, folder), load_lookup(spark, folder)
    table = GrowingTable(spark, new_run_dir(spark, "clean_growing"))
    loads = sorted(x[0] for x in lines.select(arrival_day()).distinct().collect())
    # Stored by day of arrival, so that each load reads its own lines and not the whole log.
    stored = new_run_dir(spark, "log_by_arrival")
    by_arrival = lines.withColumn("load_day", arrival_day())
    by_arrival.hint("rebalance", "load_day").write.partitionBy("load_day").parquet(stored)
    arrived = spark.read.schema(by_arrival.schema).parquet(stored)
    for load in loads:
        # A file name without a day has the load day '', which is stored as null.
        table.take_in(arrived.where(F.coalesce("load_day", F.lit("")) == load).drop("load_day"), lookup)
    return load_history(table)


def scan_partitioned_day(spark: SparkSession, folder: str, days: list[str] | None = None) -> DataFrame:
    """The stored clean table with day as text, pruned to ``days`` when given."""
    return clean_hits(spark, folder, days)


def daily_unique_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: hits, exact distinct client addresses and video hits (no sentinels)."""
    hits = clean_hits(spark, folder).where(F.col("day").isNotNull() & (F.col("day") != ""))
    return hits.groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("ip").alias("unique_ips"),
        F.count(F.when(F.col("cmsType") == "video", 1)).alias("video_hits"),
    )


def set_union_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Clean hits from the raw log followed by those from the formatted log."""
    lookup = load_lookup(spark, folder)
    from_raw = logs.ingest_raw(raw_lines(spark, folder), lookup)
    from_fmt = logs.clean_formatted(formatted_lines(spark, folder), lookup)
    return from_raw.unionByName(from_fmt)


# ---------------------------------------------------------------- reports

def video_views_top(spark: SparkSession, folder: str, day: str = DEFAULT_REPORT_DAY,
                    n: int | None = None) -> DataFrame:
    """One day's video views per content id, most viewed first."""
    return reports.views_by_video(clean_hits(spark, folder, [day]), day, n)


VIDEO_VIEWS_TOP_QUERY = """
SELECT day, cmsId, count(*) AS times
FROM IDENTIFIER(:view)
WHERE day = :day AND cmsType = 'video'
GROUP BY day, cmsId
ORDER BY times DESC, cmsId ASC
"""


def video_views_top_sql(spark: SparkSession, folder: str, day: str = DEFAULT_REPORT_DAY,
                        n: int | None = None) -> DataFrame:
    """The one-day view ranking in SQL over a named view, the day a bound parameter."""
    view = unique_name("clean_access")
    clean_hits(spark, folder).createOrReplaceTempView(view)
    out = spark.sql(VIDEO_VIEWS_TOP_QUERY, args={"view": view, "day": day})
    return out if n is None else out.limit(n)


def video_city_views(spark: SparkSession, folder: str, day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """One day's video views per (city, content id)."""
    return reports.views_by_city(clean_hits(spark, folder, [day]), day)


def video_city_top3(spark: SparkSession, folder: str, day: str = DEFAULT_REPORT_DAY,
                    n: int = 3) -> DataFrame:
    """One day's ``n`` most viewed videos in each city, with their rank."""
    return reports.top_by_city(clean_hits(spark, folder, [day]), day, n)


def video_traffic_top(spark: SparkSession, folder: str, day: str = DEFAULT_REPORT_DAY,
                      n: int | None = None) -> DataFrame:
    """One day's bytes served per video id, largest first."""
    return reports.traffic_by_video(clean_hits(spark, folder, [day]), day, n)


def video_reports_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Views, traffic and city ranks for every day from one shared aggregate."""
    return reports.all_day_reports(clean_hits(spark, folder))


def daily_type_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and content type: hits, bytes served and distinct items."""
    return reports.content_type_mix(clean_hits(spark, folder))


def hourly_video_views(spark: SparkSession, folder: str) -> DataFrame:
    """Video views and distinct videos per day and local hour."""
    return reports.hourly_video_views(clean_hits(spark, folder))
