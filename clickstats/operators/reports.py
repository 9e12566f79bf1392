"""Daily video reports over the clean access table, and the published-report views.

All rankings break ties by content id, so results are deterministic.  Per-group
top-N uses ``row_number`` over a window followed by a rank filter, which Spark
plans with a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def video_hits(hits: DataFrame, day: str | None) -> DataFrame:
    """Hits of content type exactly 'video', of one day or (``None``) every day."""
    cond = F.col("cmsType") == "video"
    if day is not None:
        cond = (F.col("day") == F.lit(day)) & cond
    return hits.where(cond)


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int | None,
                    rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order``; keep rank <= n."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col(rank_col) <= n)


def views_by_video(hits: DataFrame, day: str, n: int | None = None) -> DataFrame:
    """One day's video views per content id, most viewed first (ties by id)."""
    out = (
        video_hits(hits, day)
        .groupBy("day", "cmsId")
        .agg(F.count(F.lit(1)).alias("times"))
        .orderBy(F.desc("times"), F.asc("cmsId"))
    )
    return out if n is None else out.limit(n)


def views_by_city(hits: DataFrame, day: str | None) -> DataFrame:
    """Video views per (day, city, content id)."""
    return (
        video_hits(hits, day)
        .groupBy("day", "city", "cmsId")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def top_by_city(hits: DataFrame, day: str | None, n: int | None = 3) -> DataFrame:
    """The ``n`` most viewed videos in each (day, city), ranked 1..n."""
    return top_n_per_group(
        views_by_city(hits, day), ["day", "city"], [F.desc("times"), F.asc("cmsId")], n,
        rank_col="timesRank",
    ).select("day", "city", "cmsId", "times", "timesRank")


def traffic_by_video(hits: DataFrame, day: str, n: int | None = None) -> DataFrame:
    """One day's bytes served per video id, largest first (ties by id)."""
    out = (
        video_hits(hits, day)
        .groupBy("day", "cmsId")
        .agg(F.sum("traffic").cast("bigint").alias("trafficSum"))
        .orderBy(F.desc("trafficSum"), F.asc("cmsId"))
    )
    return out if n is None else out.limit(n)


def video_day_sums(hits: DataFrame) -> DataFrame:
    """Views and bytes of every video on every day, under the names of the published tables."""
    return video_hits(hits, None).groupBy("day", F.col("cmsId").alias("cms_id")).agg(
        F.count("*").alias("times"), F.sum("traffic").alias("traffic_sum"))


def all_day_reports(hits: DataFrame) -> DataFrame:
    """Every day's three reports from one aggregate to (day, city, content id).

    The scan and the partial aggregation happen once; day totals and city ranks
    are windows over the small aggregate, not further scans of the hits.
    """
    agg = (
        video_hits(hits, None)
        .groupBy("day", "city", "cmsId")
        .agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").cast("bigint").alias("traffic"))
    )
    per_video = Window.partitionBy("day", "cmsId")
    per_city = Window.partitionBy("day", "city").orderBy(F.desc("times"), F.asc("cmsId"))
    return agg.select(
        "day", "city", "cmsId", "times", "traffic",
        F.sum("times").over(per_video).cast("bigint").alias("day_times"),
        F.sum("traffic").over(per_video).cast("bigint").alias("day_traffic"),
        F.row_number().over(per_city).alias("city_rank"),
    )


# ------------------------------------------------------- published reports

def published_top_all(views: DataFrame, n: int) -> DataFrame:
    """The ``n`` published rows with most views over all days, ranked 1..n.

    Order: times descending, then day, content id and row id.  Each task keeps its
    own first n rows and only those meet to be ranked."""
    order = [F.desc("times"), F.asc("day"), F.asc("cms_id"), F.asc("id")]
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return views.orderBy(*order).limit(n).select(rank, "id", "day", "cms_id", "times").orderBy("rank")


def published_top(views: DataFrame, day: str, n: int = 5) -> DataFrame:
    """The ``n`` published rows of a day with most views, ranked 1..n.

    Order: times descending, then content id, then row id.  Repeated
    (day, content id) rows are separate rows.
    """
    order = [F.desc("times"), F.asc("cms_id"), F.asc("id")]
    top = views.where(F.col("day") == F.lit(day)).orderBy(*order).limit(n)
    # A top-k (each task keeps its n best rows); ranks number the n rows left.
    return top.select(
        F.row_number().over(Window.partitionBy("day").orderBy(*order)).alias("rank"),
        "id", "day", "cms_id", "times",
    )


def chart_series(top: DataFrame) -> DataFrame:
    """Chart slices: name (id as text), value (views), share and the series JSON.

    The series is the same on every row: a JSON array of ``{"name", "value"}``
    objects in rank order, built with a window over the (at most n) rows.
    """
    whole = Window.partitionBy("day")
    slices = top.select(
        "rank", "day",
        F.col("cms_id").cast("string").alias("name"),
        F.col("times").alias("value"),
    )
    total = F.sum("value").over(whole)
    pairs = F.array_sort(F.collect_list(F.struct("rank", "name", "value")).over(whole))
    return slices.select(
        "rank", "name", "value",
        F.when(total != 0, F.col("value") / total).cast("double").alias("share"),
        F.to_json(F.transform(pairs, lambda s: F.struct(s["name"].alias("name"),
                                                         s["value"].alias("value")))).alias("series"),
    )


def content_type_mix(hits: DataFrame) -> DataFrame:
    """Per day and content type: hits, bytes served and distinct content ids
    (sentinel rows left out)."""
    return hits.where(F.col("day").isNotNull() & (F.col("day") != "")).groupBy("day", "cmsType").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("traffic").cast("bigint").alias("traffic"),
        F.count_distinct("cmsId").alias("items"),
    )


def hourly_video_views(hits: DataFrame) -> DataFrame:
    """Video views per day and hour of the local wall-clock time."""
    return video_hits(hits, None).groupBy(
        "day", F.substring("time", 12, 2).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("cmsId").alias("videos"))
