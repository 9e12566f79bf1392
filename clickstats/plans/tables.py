"""Table jobs over member, student, device, text-line and published-report tables.

Each public function takes ``(spark, folder)`` plus optional parameters and
returns a DataFrame; ``folder`` holds ``<table>.parquet`` inputs.  Members come
from ``member_json`` (JSON lines), students from ``student_lines``
(``id|name|phone|email``), device readings from ``device_events``, timed text
from ``word_lines`` and published reports from ``published_views``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.functions.text import split_keep_inner
from clickstats.operators import relational, reports
from clickstats.session import new_run_dir, read_table, table_path, unique_name
from clickstats.sources.records import (
    further_fields, parse_members, parse_students, well_formed, with_age_number,
)


def members(spark: SparkSession, folder: str) -> DataFrame:
    return parse_members(read_table(spark, folder, "member_json"))


def good_members(spark: SparkSession, folder: str) -> DataFrame:
    return well_formed(members(spark, folder))


def students(spark: SparkSession, folder: str) -> DataFrame:
    return parse_students(read_table(spark, folder, "student_lines"))


# ------------------------------------------------------------- scans

def scan_json_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every member line as a record; malformed lines keep their text.

    Keys that only some lines have become columns of their inferred type."""
    lines = read_table(spark, folder, "member_json")
    return parse_members(lines, further=further_fields(lines))


def scan_delimited_students(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-separated student lines as typed rows, text kept exactly."""
    return students(spark, folder)


def json_nested_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level and nested (dotted path) fields of well-formed member records."""
    return good_members(spark, folder).select(
        "id", "name", F.col("address.city").alias("city"), F.col("address.state").alias("state"))


# ----------------------------------------------------- projections, filters

def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Member names, one row per line (null for malformed lines)."""
    return members(spark, folder).select("name")


def project_computed(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's age as a whole number and that age plus ten."""
    m = with_age_number(members(spark, folder))
    return m.select("name", "age_num", (F.col("age_num") + 10).alias("age2"))


def project_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Members bound by name to the record type (id, name, salary); its id."""
    typed = good_members(spark, folder).to(
        spark.createDataFrame([], "id BIGINT, name STRING, salary BIGINT").schema)
    return typed.select("id")


def filter_age_between(spark: SparkSession, folder: str, low: int = 13, high: int = 19) -> DataFrame:
    """Members whose whole-number age lies in [low, high]."""
    m = with_age_number(members(spark, folder))
    return m.where(F.col("age_num").between(low, high)).select("id", "name", "age_num")


def filter_missing_names(spark: SparkSession, folder: str) -> DataFrame:
    """Students whose name is exactly '' or exactly 'NULL'."""
    return students(spark, folder).where(F.col("name").isin("", "NULL"))


def filter_name_prefix(spark: SparkSession, folder: str, letter: str = "O") -> DataFrame:
    """Students whose name's first character is ``letter`` (exact code point)."""
    s = students(spark, folder)
    return s.where((F.length("name") > 0) & (F.substring("name", 1, 1) == F.lit(letter)))


def member_row_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's name, age and salary packed into a map of text values."""
    m = good_members(spark, folder)
    return m.select("id", F.create_map(
        F.lit("name"), F.col("name"),
        F.lit("age"), F.col("age"),
        F.lit("salary"), F.col("salary").cast("string"),
    ).alias("fields"))


# -------------------------------------------------------------- aggregates

def agg_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Members per whole-number age; a missing age is a group of its own."""
    return with_age_number(members(spark, folder)).groupBy("age_num").agg(
        F.count(F.lit(1)).alias("n"))


def agg_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Members, mean, minimum and maximum salary per state."""
    return good_members(spark, folder).groupBy(F.col("address.state").alias("state")).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("salary").alias("mean_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def agg_vector_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sum of the favorite-number arrays, per array position."""
    m = good_members(spark, folder).select(F.posexplode("favorite_numbers").alias("pos", "x"))
    return m.groupBy("pos").agg(
        F.coalesce(F.sum("x"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("arrays"),
    )


def agg_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null reading of each device, sorted ascending (NaN last)."""
    d = read_table(spark, folder, "device_events").select("device", "signal")
    out = relational.sorted_values(d, "device", "signal", "signals")
    return out.select("device", "signals", F.size("signals").cast("bigint").alias("n"))


def agg_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per device type folded to a (sum, count) pair plus row count."""
    d = read_table(spark, folder, "device_events")
    return d.groupBy("device_type").agg(
        F.sum("signal").alias("sum_signal"),
        F.count("signal").alias("n_signal"),
        F.count(F.lit(1)).alias("rows"),
    )


def device_top_signals(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` highest readings of every device, ranked."""
    d = read_table(spark, folder, "device_events").where(
        F.col("signal").isNotNull() & ~F.isnan("signal"))
    ranked = reports.top_n_per_group(
        d, ["device"],
        [F.desc("signal"), F.asc("event_time"), F.asc("guid"), F.asc("arrival_time")], n)
    return ranked.select("device", "rank", "signal", "event_time", "guid")


def log_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number of log lines, their total and greatest length in characters."""
    a = read_table(spark, folder, "access_lines")
    return a.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("chars"),
        F.max(F.length("value")).cast("bigint").alias("longest"),
    )


def line_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many times each exact log line occurs."""
    return read_table(spark, folder, "access_lines").groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each space-separated word, compared exactly."""
    w = relational.words(read_table(spark, folder, "word_lines"), "line")
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def flat_map_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each log line expanded to its space-separated tokens with positions."""
    a = read_table(spark, folder, "access_lines")
    return a.select("value", F.posexplode(split_keep_inner(F.col("value"), " ")).alias("pos", "token"))


# --------------------------------------------------------------- sorting

def sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Members by salary, highest first, nulls last; ties by id then name."""
    m = good_members(spark, folder).select("id", "name", "salary")
    out = relational.with_positions(
        m, [F.desc_nulls_last("salary"), F.asc_nulls_first("id"), F.asc_nulls_first("name")])
    return out.select("pos", "id", "name", "salary")


def sort_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Students by name ascending, then id descending, then phone and email."""
    out = relational.with_positions(
        students(spark, folder),
        [F.asc("name"), F.desc("id"), F.asc("phone"), F.asc("email")])
    return out.select("pos", "id", "name", "phone", "email")


def sort_within_partitions(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Device readings clustered by device into ``n`` partitions, each sorted
    by device and event time."""
    d = read_table(spark, folder, "device_events")
    return d.repartition(n, "device").sortWithinPartitions("device", "event_time")


def limit_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` student lines, in no particular order."""
    return read_table(spark, folder, "student_lines").select("value").limit(n)


def sample_rows(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of log lines without replacement."""
    return read_table(spark, folder, "access_lines").sample(False, fraction, seed)


def sample_exact_size(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42,
                      replacement: bool = False) -> DataFrame:
    """A seeded random sample of exactly ``n`` log lines; all of them if there are fewer.

    With ``replacement`` the ``n`` draws are independent of each other."""
    return relational.exact_sample(read_table(spark, folder, "access_lines"), n, seed, replacement,
                                   table_path(folder, "access_lines"))


def repartition_rows(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Log lines spread round-robin over ``n`` partitions, written as ``n`` files."""
    out = new_run_dir(spark, "repartitioned")
    read_table(spark, folder, "access_lines").repartition(n).write.parquet(out)
    return spark.read.schema("value STRING, file_name STRING").parquet(out)


# ------------------------------------------------------------ set operations

def set_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct formatted log lines."""
    return read_table(spark, folder, "formatted_lines").select("value").distinct()


def set_intersect_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids present among both students and well-formed members, each once."""
    m = good_members(spark, folder).where(F.col("id").isNotNull()).select("id")
    return students(spark, folder).select("id").intersect(m)


# ------------------------------------------------------------------ joins

def _member_names(spark: SparkSession, folder: str) -> DataFrame:
    return good_members(spark, folder).select("id", F.col("name").alias("member_name"))


def _student_names(spark: SparkSession, folder: str) -> DataFrame:
    return students(spark, folder).select(F.col("id").alias("sid"), F.col("name").alias("student_name"))


def join_inner_self(spark: SparkSession, folder: str) -> DataFrame:
    """Students joined to themselves on id, both sides' columns prefixed."""
    s = students(spark, folder)
    left = s.select(*[F.col(c).alias(f"l_{c}") for c in s.columns])
    right = s.select(*[F.col(c).alias(f"r_{c}") for c in s.columns])
    return left.join(right, F.col("l_id") == F.col("r_id"), "inner")


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Members left-joined to students on id."""
    j = _member_names(spark, folder).join(_student_names(spark, folder), F.col("id") == F.col("sid"), "left")
    return j.select("id", "member_name", "student_name")


def join_right(spark: SparkSession, folder: str) -> DataFrame:
    """Members right-joined to students on id: every student kept."""
    j = _member_names(spark, folder).join(_student_names(spark, folder), F.col("id") == F.col("sid"), "right")
    return j.select(F.col("sid").alias("id"), "member_name", "student_name")


def join_full(spark: SparkSession, folder: str) -> DataFrame:
    """Members full-outer-joined to students on id."""
    j = _member_names(spark, folder).join(_student_names(spark, folder), F.col("id") == F.col("sid"), "full")
    return j.select(F.coalesce("id", "sid").alias("id"), "member_name", "student_name")


def join_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per id, the sorted student names and member names."""
    s = students(spark, folder).select("id", "name")
    m = good_members(spark, folder).select("id", "name")
    return relational.cogroup(s, m, "id", "name", "name", "student_names", "member_names")


def join_with_predicate(spark: SparkSession, folder: str, bound: int = 3) -> DataFrame:
    """Students self-joined on the raw id text where the id exceeds ``bound``;
    emits the id times nine and the right side's name."""
    from clickstats.functions.text import int_or_null, split_all

    f = split_all(F.col("value"), "|")
    rows = read_table(spark, folder, "student_lines").where(F.size(f) >= 2).select(
        F.get(f, 0).alias("key"), F.get(f, 1).alias("name"))
    rows = rows.withColumn("knum", int_or_null(F.col("key")))
    a = rows.where(F.col("knum") > bound).select(F.col("key").alias("akey"), "knum")
    b = rows.where(F.col("knum") > bound).select(F.col("key").alias("bkey"), "name")
    return a.join(b, F.col("akey") == F.col("bkey")).select(
        (F.col("knum") * 9).cast("bigint").alias("key9"), "name")


# -------------------------------------------------------------- SQL surface

def sql_global_view(spark: SparkSession, folder: str) -> DataFrame:
    """Students registered as an application-wide view, counted by name from a
    second session."""
    view = unique_name("students")
    students(spark, folder).createOrReplaceGlobalTempView(view)
    other = spark.newSession()
    return other.sql(
        "SELECT name, count(*) AS n FROM IDENTIFIER(:v) GROUP BY name",
        args={"v": f"global_temp.{view}"},
    )


def sql_on_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and views per day, querying the published-views file by path."""
    path = table_path(folder, "published_views").replace("`", "``")
    return spark.sql(
        f"SELECT day, count(*) AS rows, sum(times) AS views FROM parquet.`{path}` GROUP BY day")


def sql_source_view(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and distinct videos per day over a view declared with USING parquet."""
    view = unique_name("published_traffic")
    path = table_path(folder, "published_traffic").replace("'", "\\'")
    spark.sql(f"CREATE TEMPORARY VIEW {view} USING parquet OPTIONS (path '{path}')")
    return spark.sql(
        "SELECT day, CAST(sum(traffic_sum) AS BIGINT) AS traffic, count(DISTINCT cms_id) AS videos "
        "FROM IDENTIFIER(:v) GROUP BY day", args={"v": view})


# ------------------------------------------------------ published reports

def report_top5(spark: SparkSession, folder: str, day: str = "20240301", n: int = 5) -> DataFrame:
    """The ``n`` published rows of a day with the most views."""
    return reports.published_top(read_table(spark, folder, "published_views"), day, n)


def top_k(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` published rows with the most views over all days."""
    return reports.published_top_all(read_table(spark, folder, "published_views"), n)


def report_chart_series(spark: SparkSession, folder: str, day: str = "20240301", n: int = 5) -> DataFrame:
    """A day's top rows as chart name/value pairs with shares and series JSON."""
    return reports.chart_series(report_top5(spark, folder, day, n))


# ---------------------------------------------------------- user functions

def ip_to_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each formatted line's client address converted by a vectorized user function."""
    from clickstats.functions.text import split_all
    from clickstats.operators.udfs import ip_number_udf

    f = split_all(F.col("value"), "\t")
    hits = read_table(spark, folder, "formatted_lines").where(F.size(f) >= 4).select(
        F.get(f, 3).alias("ip"))
    return hits.select("ip", ip_number_udf("ip").alias("ip_number"))


def udaf_mean_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per member state through a mean function registered for SQL."""
    from clickstats.operators.udfs import partial_mean_sql, register_mean

    fn = register_mean(spark)
    view = unique_name("members")
    good_members(spark, folder).createOrReplaceTempView(view)
    out = spark.sql(partial_mean_sql(view, "address.state", "salary", fn))
    return out.select(F.col("grp").alias("state"), F.col("mean_value").alias("mean_salary"))


def udaf_mean_mergeable(spark: SparkSession, folder: str) -> DataFrame:
    """Mean signal per device from mergeable per-partition partial states."""
    from clickstats.operators.udfs import partial_means

    return partial_means(read_table(spark, folder, "device_events"), "device", "signal")


def url_segments(spark: SparkSession, folder: str, prefix: str = "http://www.site.test/") -> DataFrame:
    """The path segments of each formatted line's URL, from a table function."""
    from clickstats.functions.text import split_all
    from clickstats.operators.udfs import UrlSegments

    f = split_all(F.col("value"), "\t")
    urls = read_table(spark, folder, "formatted_lines").where(F.size(f) >= 2).select(
        F.get(f, 1).alias("url"))
    view = unique_name("urls")
    urls.createOrReplaceTempView(view)
    fn = unique_name("url_segments")
    spark.udtf.register(fn, UrlSegments)
    return spark.sql(
        f"SELECT u.url, s.idx, s.segment FROM {view} u, LATERAL {fn}(u.url, :p) s",
        args={"p": prefix})


def map_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """A per-partition summary of the log lines from a function over whole partitions."""
    from clickstats.operators.udfs import partition_summary

    return partition_summary(read_table(spark, folder, "access_lines"))
