"""Jobs that look into the log beyond the daily reports: how visitors move, how a
video's views develop, and whether the published reports agree with the log.

Each function takes ``(spark, folder)`` plus optional parameters.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstats.functions.logtime import DEFAULT_ZONE
from clickstats.operators import logs, moves
from clickstats.operators.logs import UNREADABLE_DAY
from clickstats.plans import access, publish
from clickstats.session import new_run_dir, read_table

#: The value of ``uid`` in the query part of a request path.
_VISITOR = r"^[^?#]*\?(?:[^#]*?&)?uid=([^&#]*)"


def known_visitors(lines: DataFrame, zone: str = DEFAULT_ZONE, prefix: str = logs.DEFAULT_PREFIX) -> DataFrame:
    """Clean hits with a visitor and a readable time: visitor, time, cmsType, cmsId and day."""
    fields = logs.format_fields(lines.select("value"), zone)
    fields = fields.where("accepted").where(logs.keep_formatted(F.col("url"), F.col("ip")))
    path = F.get(logs.raw_tokens(F.col("value")), 6)
    fields = fields.withColumn("visitor", F.regexp_extract(path, _VISITOR, 1)).where("visitor != ''")
    fields = logs.with_segments(fields, "url", prefix)
    bad, hit = logs.clean_columns(*[F.col(c) for c in ("time", "url", "traffic", "ip")], prefix, F.col("_segs"))
    return fields.where(~bad & (hit["day"] != UNREADABLE_DAY)).select(
        "visitor", "time", *[hit[c].alias(c) for c in ("cmsType", "cmsId", "day")])


def visitor_hits(lines: DataFrame, zone: str = DEFAULT_ZONE, prefix: str = logs.DEFAULT_PREFIX) -> DataFrame:
    """Content hits of known visitors: visitor, ts, type and id.

    Lines that repeat are one delivery made twice and count once.  Hits without a
    content type, a readable time or a visitor are left out.
    """
    hits = known_visitors(lines.select("value").distinct(), zone, prefix).where("cmsType != ''")
    return hits.select(
        "visitor", F.to_timestamp(F.concat("time", F.lit(" " + zone)), "yyyy-MM-dd HH:mm:ss XXX").alias("ts"),
        F.col("cmsType").alias("type"), F.col("cmsId").alias("id"))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the visitors who first came on a day, how many come back each number of days later.

    A visitor's hits first become the set of days with any, so a busy one weighs no more."""
    day = F.to_date("day", "yyyyMMdd")
    visitors = known_visitors(access.raw_lines(spark, folder)).groupBy("visitor").agg(F.collect_set(day).alias("days"))
    first = F.array_min("days")
    visits = visitors.select(first.alias("first"), F.explode("days").alias("day"))
    counts = visits.groupBy("first", F.date_diff("day", "first").alias("days_later")).agg(F.count("*").alias("visitors"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort", cohort).select(
        F.date_format("first", "yyyyMMdd").alias("first_day"), "days_later", "visitors", "cohort",
        (F.col("visitors") / F.col("cohort")).alias("share"))


def video_views_forecast(spark: SparkSession, folder: str, day: str = "20240314", history: int = 7) -> DataFrame:
    """How often each video seen before ``day`` should be viewed on it, beside the views it got.

    A linear model of a video's views on the day before and its means over the last three
    and ``history`` days, fitted to every earlier day that has one before it.  Days before
    the log begins don't count in a mean.  Without such a day to learn from, the forecast is
    the views of the day before.
    """
    views = access.clean_hits(spark, folder).where(
        (F.col("cmsType") == "video") & (F.col("day") != UNREADABLE_DAY) & (F.col("day") <= day)).groupBy("cmsId", "day").count()
    at = F.date_diff(F.lit(datetime.strptime(day, "%Y%m%d").date()), F.to_date("day", "yyyyMMdd"))
    path = new_run_dir(spark, "video_days")
    views.select("cmsId", at.alias("ago"), "count").write.parquet(path)
    stored = spark.read.schema("cmsId BIGINT, ago INT, `count` BIGINT").parquet(path)
    longest = stored.agg(F.max("ago")).first()[0] or 0
    by_day = stored.groupBy("cmsId").agg(
        F.map_from_entries(F.collect_list(F.struct("ago", "count"))).alias("views"), F.max("ago").alias("since")).where("since > 0")
    on = lambda d: F.coalesce(F.try_element_at("views", d), F.lit(0)).cast("double")

    def mean(days: int) -> Column:
        last = F.least(F.col("ago") + days, F.lit(longest))
        return F.aggregate(F.sequence(F.col("ago") + 1, last), F.lit(0.0), lambda x, d: x + on(d)) / (last - F.col("ago"))

    # A video's row for each day that has one before it in the log; day 0 is the one to forecast.
    days = by_day.select("cmsId", "views", "since", F.explode(F.sequence(F.lit(0), F.greatest(F.col("since") - 1, F.lit(0)))).alias("ago"))
    rows = days.select("cmsId", "ago", on(F.col("ago")).alias("label"), on(F.col("ago") + 1).alias("before"),
                       mean(3).alias("recent"), mean(history).alias("usual"))
    rows = VectorAssembler(inputCols=["before", "recent", "usual"], outputCol="features").transform(rows)
    known, asked = rows.where("ago > 0"), rows.where("ago = 0")
    if known.isEmpty():
        found = asked.withColumn("prediction", F.col("before"))
    else:
        found = LinearRegression(regParam=1e-6, elasticNetParam=0.0, solver="normal").fit(known).transform(asked)
    return found.select("cmsId", F.greatest("prediction", F.lit(0.0)).alias("forecast"), F.col("label").cast("bigint").alias("views"))


def page_moves(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Which content item follows which within a visit, how often and after how many seconds."""
    hits, path = visitor_hits(access.raw_lines(spark, folder)), new_run_dir(spark, "visitor_hits")
    hits.write.parquet(path)
    return moves.moves(spark.read.schema(hits.schema).parquet(path), gap)


def video_history_libsvm(spark: SparkSession, folder: str, day: str = "20240314", history: int = 7) -> DataFrame:
    """Each video's views on ``day`` and on the days before it, stored as LIBSVM text and read back.

    The label is the views on ``day``; feature i is the views i days before.  Days
    without views are left out of the text.
    """
    last = datetime.strptime(day, "%Y%m%d")
    days = [(last - timedelta(days=i)).strftime("%Y%m%d") for i in range(history + 1)]
    views = access.clean_hits(spark, folder, days).where("cmsType = 'video'").groupBy("cmsId", "day").count()
    ago = F.array_position(F.array(*map(F.lit, days)), F.col("day")) - 1
    videos = views.groupBy("cmsId").agg(
        F.coalesce(F.sum(F.when(ago == 0, F.col("count"))), F.lit(0)).alias("label"),
        F.array_sort(F.collect_list(F.when(ago > 0, F.struct(ago.alias("i"), "count")))).alias("features"))
    entries = F.transform("features", lambda f: F.concat_ws(":", f["i"], f["count"]))
    path = new_run_dir(spark, "video_history")
    videos.select(F.concat_ws(" ", F.col("label").cast("string"), entries).alias("value")).write.text(path)
    stored = spark.read.format("libsvm").option("numFeatures", history).load(path)
    filled = F.filter(F.transform(vector_to_array("features"), lambda x, i: F.struct(
        (i + 1).alias("i"), x.alias("x"))), lambda f: f["x"] != 0)
    return stored.select("label", filled.alias("f")).select(
        "label", F.col("f.i").alias("indices"), F.col("f.x").alias("values"))


def report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row, published or due, and whether what is published is right.

    ``published`` counts the published rows of a (report, day, city, cms_id),
    ``computed`` is what the log gives and ``matching`` counts the published rows that
    say so.  The status is the first that fits: missing, unfounded (the log has no
    such row), repeated, wrong, ok.
    """
    key = ["report", "day", "city", "cms_id"]
    stored = publish.combined({
        "views": read_table(spark, folder, "published_views"),
        "city": read_table(spark, folder, "published_city_views"),
        "traffic": read_table(spark, folder, "published_traffic")})
    stored = stored.groupBy(*key, "value", "times_rank").count()
    hits = access.clean_hits(spark, folder).where(F.col("day") != UNREADABLE_DAY)
    due = publish.combined(publish.day_reports(hits, None)).select(
        *[F.col(c).alias("due_" + c) for c in key], F.col("value").alias("computed"), F.col("times_rank").alias("rank"))
    same = [F.col(c).eqNullSafe(F.col("due_" + c)) for c in key]
    agrees = F.col("value").eqNullSafe(F.col("computed")) & F.col("times_rank").eqNullSafe(F.col("rank"))
    rows = stored.join(due, same, "full").groupBy(*[F.coalesce(c, "due_" + c).alias(c) for c in key]).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("published"),
        F.max("computed").alias("computed"),
        F.coalesce(F.sum(F.when(agrees, F.col("count"))), F.lit(0)).alias("matching"))
    status = (F.when(F.col("published") == 0, "missing").when(F.col("computed").isNull(), "unfounded")
              .when(F.col("published") > 1, "repeated").when(F.col("matching") == 0, "wrong").otherwise("ok"))
    return rows.withColumn("status", status)
