"""Access-log parsing: raw lines to formatted records to the clean access table.

Raw line tokens (split on single spaces): 0 client IP, 3-4 bracketed time,
9 bytes sent, 11 quoted URL.  The format step keeps ``time, url, traffic, ip``;
the clean step derives content type and id from the URL path after the site
prefix, adds a city from the client address and a ``yyyyMMdd`` day.

Everything is a column expression, so parsing stays in whole-stage code
generation and filters on the result reach the scan.  Each expression is safe on
its own (``get`` instead of ``[]``, ``try_cast`` behind a digit guard), because
Catalyst may evaluate projections before or after filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstats.functions.ip import ipv4_number
from clickstats.functions.logtime import DEFAULT_ZONE, day_key, parse_log_time, wall_clock_text, epoch_ms
from clickstats.functions.text import int_or_null, is_int_text, split_keep_inner
from clickstats.operators.geo import RangeLookup, with_range_value

DEFAULT_PREFIX = "http://www.site.test/"
CLEAN_COLUMNS = ["url", "cmsType", "cmsId", "traffic", "ip", "city", "time", "day"]
CLEAN_SCHEMA = (
    "url STRING, cmsType STRING, cmsId BIGINT, traffic BIGINT, ip STRING, "
    "city STRING, time STRING, day STRING"
)
UNKNOWN_CITY = "unknown"
#: The day of hits whose time can't be read, which becomes epoch 0.
UNREADABLE_DAY = "19700101"


# ---------------------------------------------------------------- format step

def once(expr: Column, name: str) -> Column:
    """``expr`` as column ``name``, produced by a generator.

    Catalyst copies a projected expression into every filter it pushes below
    the projection; a generator's output cannot be pushed through, so an
    expensive split made this way runs once per row, after any repartition.
    """
    return F.inline(F.array(F.struct(expr.alias(name))))


def raw_tokens(value: Column) -> Column:
    return split_keep_inner(value, " ")


def raw_time_text(tokens: Column) -> Column:
    """Tokens 3 and 4 joined by a space; null when the line is shorter."""
    return F.when(F.size(tokens) >= 5, F.concat_ws(" ", F.get(tokens, 3), F.get(tokens, 4)))


def normalize_times(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each line with its raw time, wall-clock time in ``zone`` and epoch millis."""
    tokens = raw_tokens(F.col("value"))
    raw = raw_time_text(tokens)
    ts = parse_log_time(raw)
    return lines.select(
        "value",
        raw.alias("raw_time"),
        wall_clock_text(ts, zone).alias("time"),
        epoch_ms(ts).alias("epoch_ms"),
    )


def format_fields(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every raw line with ``accepted`` and, when accepted, time, url, traffic, ip.

    A line is accepted with at least 12 tokens and a URL token of two or more
    characters (the quotes that are stripped).
    """
    cols = lines.columns
    tok = lines.select("*", once(raw_tokens(F.col("value")), "_tok"))
    tokens = F.col("_tok")
    url_tok = F.get(tokens, 11)
    accepted = F.coalesce((F.size(tokens) >= 12) & (F.length(url_tok) >= 2), F.lit(False))
    ts = parse_log_time(raw_time_text(tokens))
    return tok.select(
        *cols,
        accepted.alias("accepted"),
        F.when(accepted, wall_clock_text(ts, zone)).alias("time"),
        F.when(accepted, F.substr(url_tok, F.lit(2), F.length(url_tok) - 2)).alias("url"),
        F.when(accepted, F.get(tokens, 9)).alias("traffic"),
        F.when(accepted, F.get(tokens, 0)).alias("ip"),
    )


def format_access(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Accepted raw lines as ``time, url, traffic, ip`` text columns."""
    return format_fields(lines, zone).where("accepted").select("time", "url", "traffic", "ip")


def formatted_text() -> Column:
    """The tab-joined line the format step writes."""
    return F.concat_ws("\t", "time", "url", "traffic", "ip")


# ----------------------------------------------------------------- clean step

def formatted_fields(lines: DataFrame) -> DataFrame:
    """Split formatted text lines into their tab fields and the field count."""
    split = lines.select("*", once(split_keep_inner(F.col("value"), "\t"), "_fields"))
    fields = F.col("_fields")
    return split.select(
        *lines.columns,
        F.coalesce(F.size(fields), F.lit(0)).alias("_nfields"),
        F.get(fields, 0).alias("_f_time"),
        F.get(fields, 1).alias("_f_url"),
        F.get(fields, 2).alias("_f_traffic"),
        F.get(fields, 3).alias("_f_ip"),
    )


def keep_formatted(url: Column, ip: Column) -> Column:
    """``keep_line`` for freshly formatted fields: their time is never empty,
    so the line has four fields exactly when the IP is not empty.  Not reading
    the time keeps its parsing out of the pushed-down filter."""
    return F.coalesce((ip != "") & (F.length(url) > 10), F.lit(False))


def keep_line(nfields: Column, url: Column) -> Column:
    """More than three fields and a URL longer than ten characters."""
    return F.coalesce((nfields > 3) & (F.length(url) > 10), F.lit(False))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Formatted lines that pass the field-count and URL-length filter, unchanged."""
    fields = split_keep_inner(F.col("value"), "\t")
    return lines.where(keep_line(F.coalesce(F.size(fields), F.lit(0)), F.get(fields, 1)))


def with_segments(df: DataFrame, url: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add ``_segs``, the URL's content path split on '/', as its own projection
    so the split runs once per row however often the parts are used.

    The path starts right after the first occurrence of ``prefix``; when the
    prefix is absent it starts at 0-based offset ``len(prefix) - 1`` (the offset
    an absent match of -1 plus the prefix length gives).
    """
    pos = F.instr(F.col(url), prefix)
    start = F.when(pos > 0, pos + len(prefix)).otherwise(F.lit(len(prefix)))
    return df.select("*", once(split_keep_inner(F.substr(F.col(url), start), "/"), "_segs"))


def content_parts(url: Column, prefix: str = DEFAULT_PREFIX,
                  segs: Column | None = None) -> dict[str, Column]:
    """Content type and id pieces of a URL, from ``with_segments``' column."""
    pos = F.instr(url, prefix)
    has_prefix = F.coalesce(pos > 0, F.lit(False))
    fallback = len(prefix) - 1
    short = F.coalesce(~has_prefix & (F.length(url) < fallback), F.lit(False))
    if segs is None:
        start = F.when(has_prefix, pos + len(prefix)).otherwise(F.lit(fallback + 1))
        segs = split_keep_inner(F.substr(url, start), "/")
    two = F.coalesce(F.size(segs) >= 2, F.lit(False))
    seg1 = F.get(segs, 1)
    return {
        "has_prefix": has_prefix,
        "short": short,
        "two": two,
        "type": F.when(two, F.get(segs, 0)).otherwise(F.lit("")),
        "id_ok": ~two | is_int_text(seg1),
        "id": F.when(two, int_or_null(seg1)).otherwise(F.lit(0).cast("bigint")),
    }


def clean_columns(time: Column, url: Column, traffic: Column, ip: Column,
                  prefix: str = DEFAULT_PREFIX, segs: Column | None = None) -> tuple[Column, dict[str, Column]]:
    """Columns of a parsed hit and the flag that turns it into a sentinel row."""
    parts = content_parts(url, prefix, segs)
    bad = (
        ~is_int_text(traffic)
        | ~parts["id_ok"]
        | parts["short"]
        | F.coalesce(F.length(time) < 10, F.lit(True))
    )
    cols = {
        "url": url,
        "cmsType": parts["type"],
        "cmsId": parts["id"],
        "traffic": int_or_null(traffic),
        "ip": ip,
        "time": time,
        "day": day_key(time),
    }
    return bad, cols


def clean_hits(fields: DataFrame, lookup: RangeLookup | None, prefix: str = DEFAULT_PREFIX,
               time: str = "_f_time", url: str = "_f_url", traffic: str = "_f_traffic",
               ip: str = "_f_ip", keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean eight-column hits from rows already past ``keep_line``.

    Rows that fail parsing become the sentinel ``('', '', 0, 0, '', '', '', '')``.
    Good rows get the city of the range holding their address, else 'unknown'; without
    a ``lookup`` all cities are unknown.  ``keep`` names input columns carried through in front of the hit columns.
    """
    fields = with_segments(fields, url, prefix)
    bad, cols = clean_columns(F.col(time), F.col(url), F.col(traffic), F.col(ip), prefix, F.col("_segs"))
    staged = fields.select(*keep, bad.alias("_bad"), *[c.alias(k) for k, c in cols.items()])
    located = staged.withColumn("_rcity", F.lit(UNKNOWN_CITY)) if lookup is None else with_range_value(
        staged, F.when(~F.col("_bad"), ipv4_number(F.col("ip"))), lookup, "_rcity",
        missing=F.lit(UNKNOWN_CITY),
    )
    empty, zero = F.lit(""), F.lit(0).cast("bigint")
    return located.select(
        *keep,
        F.when(F.col("_bad"), empty).otherwise(F.col("url")).alias("url"),
        F.when(F.col("_bad"), empty).otherwise(F.col("cmsType")).alias("cmsType"),
        F.when(F.col("_bad"), zero).otherwise(F.col("cmsId")).alias("cmsId"),
        F.when(F.col("_bad"), zero).otherwise(F.col("traffic")).alias("traffic"),
        F.when(F.col("_bad"), empty).otherwise(F.col("ip")).alias("ip"),
        F.when(F.col("_bad"), empty).otherwise(F.col("_rcity")).alias("city"),
        F.when(F.col("_bad"), empty).otherwise(F.col("time")).alias("time"),
        F.when(F.col("_bad"), empty).otherwise(F.col("day")).alias("day"),
    )


def clean_formatted(lines: DataFrame, lookup: RangeLookup, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Formatted text lines (``value``) to the clean access table."""
    f = formatted_fields(lines)
    return clean_hits(f.where(keep_line(F.col("_nfields"), F.col("_f_url"))), lookup, prefix)


def ingest_raw(lines: DataFrame, lookup: RangeLookup | None, zone: str = DEFAULT_ZONE,
               prefix: str = DEFAULT_PREFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw log lines straight to the clean access table (format, then clean).

    The formatted fields feed the clean rules directly, without a text round
    trip: an empty IP is a trailing empty field, so the line drops.  ``keep`` names
    columns of ``lines`` carried through.
    """
    f = format_fields(lines, zone).where("accepted")
    kept = f.where(keep_formatted(F.col("url"), F.col("ip")))
    return clean_hits(kept, lookup, prefix, "time", "url", "traffic", "ip", keep)


def extract_content(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Content type and id of each kept formatted line's URL, with a status.

    ``status`` is 'ok', 'short_url' (a URL too short to hold a path) or
    'bad_id' (segment 1 is not an integer); type and id are null unless 'ok'.
    """
    f = formatted_fields(lines).where(keep_line(F.col("_nfields"), F.col("_f_url")))
    p = content_parts(F.col("_f_url"), prefix)
    status = F.when(p["short"], "short_url").when(~p["id_ok"], "bad_id").otherwise("ok")
    ok = status == "ok"
    return f.select(
        F.col("_f_url").alias("url"),
        F.when(ok, p["type"]).alias("cmsType"),
        F.when(ok, p["id"]).alias("cmsId"),
        status.alias("status"),
    )


def bad_line_reason(time: Column, url: Column, traffic: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """First reason a kept formatted line fails strict parsing, or null.

    Strict parsing also rejects URLs without the site prefix, which the
    sentinel rules would read from a fixed offset.
    """
    p = content_parts(url, prefix)
    return (
        F.when(~is_int_text(traffic), "bad_traffic")
        .when(~p["has_prefix"], "foreign_url")
        .when(~p["id_ok"], "bad_id")
        .when(F.coalesce(F.length(time) < 10, F.lit(True)), "bad_time")
    )


def split_good_bad(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Kept formatted lines with their fields and ``reason`` (null when good)."""
    f = formatted_fields(lines).where(keep_line(F.col("_nfields"), F.col("_f_url")))
    return f.withColumn("reason", bad_line_reason(F.col("_f_time"), F.col("_f_url"),
                                                  F.col("_f_traffic"), prefix))
