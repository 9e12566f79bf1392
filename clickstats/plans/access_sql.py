"""The access-log jobs' results stated as DuckDB SQL, to check the Spark jobs.

Each constant reads the input tables as views named after them
(``access_lines``, ``formatted_lines``, ``ip_cities``) with the jobs' default
parameters: zone +08:00, prefix ``http://www.site.test/``, report day
20240310.  They restate the parsing rules independently of the Spark code.
"""

# Raw line to formatted fields: split on single spaces with trailing empty
# tokens dropped, at least 12 tokens and a quoted URL of 2+ characters.
_FORMATTED = r"""
raw AS (
  SELECT value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS t
  FROM access_lines
),
fmt AS (
  SELECT t[1] AS ip, t[10] AS traffic, substr(t[12], 2, length(t[12]) - 2) AS url,
         coalesce(epoch_ms(try_strptime(t[4] || ' ' || t[5], '[%d/%b/%Y:%H:%M:%S %z]')), 0) AS ms
  FROM raw WHERE len(t) >= 12 AND length(t[12]) >= 2
),
formatted AS (
  SELECT strftime(make_timestamp((ms + 8 * 3600 * 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS time,
         url, traffic, ip
  FROM fmt
)"""

# Clean rules over (time, url, traffic, ip) rows named ``kept``.
_CLEAN = r"""
pre AS (
  SELECT *, instr(url, 'http://www.site.test/') AS pos FROM kept
),
cms AS (
  SELECT *, CASE WHEN pos > 0 THEN substr(url, pos + 21) ELSE substr(url, 21) END AS c FROM pre
),
segs AS (
  SELECT *, CASE WHEN c = '' THEN ['']
                 WHEN regexp_replace(c, '/+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(c, '/+$', ''), '/') END AS s
  FROM cms
),
flagged AS (
  SELECT *,
    coalesce(NOT regexp_full_match(traffic, '[+-]?[0-9]+') OR try_cast(traffic AS BIGINT) IS NULL, true)
    OR (len(s) >= 2 AND coalesce(NOT regexp_full_match(s[2], '[+-]?[0-9]+')
                                 OR try_cast(s[2] AS BIGINT) IS NULL, true))
    OR (pos = 0 AND length(url) < 20)
    OR coalesce(length(time) < 10, true) AS bad,
    CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
          AND CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 1) AS BIGINT) <= 255
          AND CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 2) AS BIGINT) <= 255
          AND CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 3) AS BIGINT) <= 255
          AND CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 4) AS BIGINT) <= 255
         THEN CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 1) AS BIGINT) * 16777216
            + CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 2) AS BIGINT) * 65536
            + CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 3) AS BIGINT) * 256
            + CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 4) AS BIGINT)
    END AS n
  FROM segs
),
located AS (
  SELECT f.*, r.city AS rcity
  FROM flagged f LEFT JOIN ip_cities r ON f.n BETWEEN r.ip_start AND r.ip_end
),
hits AS (
  SELECT
    CASE WHEN bad THEN '' ELSE url END AS url,
    CASE WHEN bad THEN '' WHEN len(s) >= 2 THEN s[1] ELSE '' END AS cmsType,
    CASE WHEN bad THEN 0 WHEN len(s) >= 2 THEN CAST(s[2] AS BIGINT) ELSE 0 END AS cmsId,
    CASE WHEN bad THEN 0 ELSE CAST(traffic AS BIGINT) END AS traffic,
    CASE WHEN bad THEN '' ELSE ip END AS ip,
    CASE WHEN bad THEN '' ELSE coalesce(rcity, 'unknown') END AS city,
    CASE WHEN bad THEN '' ELSE time END AS time,
    CASE WHEN bad THEN '' ELSE replace(substr(time, 1, 10), '-', '') END AS day
  FROM located
)"""

# Formatted text lines to kept (time, url, traffic, ip) rows.
_KEPT_FROM_TEXT = r"""
lines AS (
  SELECT value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
  FROM formatted_lines
),
kept AS (
  SELECT f[1] AS time, f[2] AS url, f[3] AS traffic, f[4] AS ip
  FROM lines WHERE len(f) > 3 AND length(f[2]) > 10
)"""

CLEAN_HITS_FROM_RAW_SQL = (
    "WITH " + _FORMATTED + ",\nkept AS (SELECT * FROM formatted WHERE ip <> '' AND length(url) > 10),"
    + _CLEAN + "\nSELECT * FROM hits"
)

CLEAN_HITS_FROM_TEXT_SQL = "WITH " + _KEPT_FROM_TEXT + "," + _CLEAN + "\nSELECT * FROM hits"

FORMATTED_RECORDS_SQL = "WITH " + _FORMATTED + "\nSELECT time, url, traffic, ip FROM formatted"

VALID_LINES_SQL = "WITH " + _KEPT_FROM_TEXT + r"""
SELECT value FROM lines WHERE len(f) > 3 AND length(f[2]) > 10"""

_RAW_HITS = "WITH " + _FORMATTED + ",\nkept AS (SELECT * FROM formatted WHERE ip <> '' AND length(url) > 10)," + _CLEAN

VIDEO_VIEWS_ONE_DAY_SQL = _RAW_HITS + """
SELECT day, cmsId, count(*) AS times FROM hits
WHERE day = '20240310' AND cmsType = 'video'
GROUP BY day, cmsId ORDER BY times DESC, cmsId"""

VIDEO_TRAFFIC_ONE_DAY_SQL = _RAW_HITS + """
SELECT day, cmsId, CAST(sum(traffic) AS BIGINT) AS trafficSum FROM hits
WHERE day = '20240310' AND cmsType = 'video'
GROUP BY day, cmsId ORDER BY trafficSum DESC, cmsId"""

VIDEO_CITY_VIEWS_ONE_DAY_SQL = _RAW_HITS + """
SELECT day, city, cmsId, count(*) AS times FROM hits
WHERE day = '20240310' AND cmsType = 'video'
GROUP BY day, city, cmsId"""

VIDEO_CITY_TOP3_ONE_DAY_SQL = _RAW_HITS + """
SELECT day, city, cmsId, times, CAST(timesRank AS INTEGER) AS timesRank FROM (
  SELECT day, city, cmsId, count(*) AS times,
         row_number() OVER (PARTITION BY day, city ORDER BY count(*) DESC, cmsId) AS timesRank
  FROM hits WHERE day = '20240310' AND cmsType = 'video'
  GROUP BY day, city, cmsId)
WHERE timesRank <= 3"""

VIDEO_REPORTS_ALL_DAYS_SQL = _RAW_HITS + """,
agg AS (
  SELECT day, city, cmsId, count(*) AS times, CAST(sum(traffic) AS BIGINT) AS traffic
  FROM hits WHERE cmsType = 'video' GROUP BY day, city, cmsId
)
SELECT day, city, cmsId, times, traffic,
       CAST(sum(times) OVER (PARTITION BY day, cmsId) AS BIGINT) AS day_times,
       CAST(sum(traffic) OVER (PARTITION BY day, cmsId) AS BIGINT) AS day_traffic,
       CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cmsId) AS INTEGER) AS city_rank
FROM agg"""

DAILY_UNIQUE_IPS_SQL = _RAW_HITS + """
SELECT day, count(*) AS hits, count(DISTINCT ip) AS unique_ips,
       count(*) FILTER (WHERE cmsType = 'video') AS video_hits
FROM hits WHERE day <> '' GROUP BY day"""

SCAN_PARTITIONED_DAY_SQL = _RAW_HITS + """
SELECT url, cmsType, cmsId, traffic, ip, city, time, nullif(day, '') AS day FROM hits"""

UNION_HITS_SQL = (
    _RAW_HITS + "\nSELECT * FROM hits UNION ALL ("
    + "WITH " + _KEPT_FROM_TEXT + "," + _CLEAN + "\nSELECT * FROM hits)"
)

# Raw line tokens, for the time-normalizing job.
_RAW_TOKENS = r"""
raw AS (
  SELECT value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS t
  FROM access_lines
)"""

RAW_LOG_TIMES_SQL = "WITH " + _RAW_TOKENS + r""",
r AS (SELECT value, CASE WHEN len(t) >= 5 THEN t[4] || ' ' || t[5] END AS raw_time FROM raw),
p AS (SELECT *, coalesce(epoch_ms(try_strptime(raw_time, '[%d/%b/%Y:%H:%M:%S %z]')), 0) AS ms FROM r)
SELECT value, raw_time,
       strftime(make_timestamp((ms + 8 * 3600 * 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS time,
       ms AS epoch_ms
FROM p"""

# Kept formatted lines with their URL's content path pieces.
_URL_PARTS = "WITH " + _KEPT_FROM_TEXT + r""",
kv AS (SELECT value, f[1] AS time, f[2] AS url, f[3] AS traffic, f[4] AS ip
       FROM lines WHERE len(f) > 3 AND length(f[2]) > 10),
pre AS (SELECT *, instr(url, 'http://www.site.test/') AS pos FROM kv),
cms AS (SELECT *, CASE WHEN pos > 0 THEN substr(url, pos + 21) ELSE substr(url, 21) END AS c FROM pre),
segs AS (
  SELECT *, CASE WHEN c = '' THEN ['']
                 WHEN regexp_replace(c, '/+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(c, '/+$', ''), '/') END AS s,
         coalesce(regexp_full_match(traffic, '[+-]?[0-9]+') AND TRY_CAST(traffic AS BIGINT) IS NOT NULL, false)
           AS traffic_ok
  FROM cms
),
parts AS (
  SELECT *, pos = 0 AND length(url) < 20 AS short,
         len(s) < 2 OR coalesce(regexp_full_match(s[2], '[+-]?[0-9]+')
                                AND TRY_CAST(s[2] AS BIGINT) IS NOT NULL, false) AS id_ok
  FROM segs
)"""

URL_CONTENT_SQL = _URL_PARTS + """
SELECT url,
       CASE WHEN NOT short AND id_ok THEN (CASE WHEN len(s) >= 2 THEN s[1] ELSE '' END) END AS cmsType,
       CASE WHEN NOT short AND id_ok THEN (CASE WHEN len(s) >= 2 THEN CAST(s[2] AS BIGINT) ELSE 0 END) END AS cmsId,
       CASE WHEN short THEN 'short_url' WHEN NOT id_ok THEN 'bad_id' ELSE 'ok' END AS status
FROM parts"""

BAD_LINE_REASONS_SQL = _URL_PARTS + """
SELECT value, reason FROM (
  SELECT value,
         CASE WHEN NOT traffic_ok THEN 'bad_traffic'
              WHEN pos = 0 THEN 'foreign_url'
              WHEN NOT id_ok THEN 'bad_id'
              WHEN coalesce(length(time) < 10, true) THEN 'bad_time' END AS reason
  FROM parts)
WHERE reason IS NOT NULL"""

CLEAN_LOAD_COUNTS_SQL = "WITH " + _KEPT_FROM_TEXT + "," + _CLEAN + """,
per_day AS (SELECT day, count(*) AS rows_written FROM hits GROUP BY day),
totals AS (
  SELECT (SELECT count(*) FROM formatted_lines) AS lines_read,
         (SELECT count(*) FROM formatted_lines) - (SELECT count(*) FROM hits) AS lines_dropped,
         (SELECT count(*) FROM hits WHERE day = '') AS sentinel_rows,
         (SELECT count(*) FROM hits WHERE day <> '' AND city = 'unknown') AS unknown_city
)
SELECT day, rows_written, lines_read, lines_dropped, sentinel_rows, unknown_city FROM per_day, totals"""

IP_SESSIONS_SQL = _RAW_HITS + """,
h AS (SELECT ip, strptime(time || ' +08:00', '%Y-%m-%d %H:%M:%S %z') AS ts,
             CASE WHEN cmsType = 'video' THEN cmsId END AS video
      FROM hits WHERE ip <> ''),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) <= INTERVAL 30 minute
                     THEN 0 ELSE 1 END AS brk FROM h),
s AS (SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip, min(ts) AS session_start, max(ts) + INTERVAL 30 minute AS session_end,
       count(*) AS hits, count(DISTINCT video) AS videos
FROM s GROUP BY ip, sid"""

# Broker records of topic 'weblog' whose value is valid UTF-8, cleaned by the
# raw-log rules and kept with their partition and offset.
_TOPIC_FORMATTED = (
    _FORMATTED
    .replace("  FROM access_lines",
             "  FROM (SELECT partition, \"offset\", try(decode(value)) AS value FROM topic_records\n"
             "        WHERE topic = 'weblog' AND try(decode(value)) IS NOT NULL)")
    .replace("  SELECT value,\n         CASE WHEN value = ''", "  SELECT partition, \"offset\", value,\n         CASE WHEN value = ''")
    .replace("  SELECT t[1] AS ip,", "  SELECT partition, \"offset\", t[1] AS ip,")
    .replace("  SELECT strftime(", "  SELECT partition, \"offset\", strftime(")
)
_TOPIC_CLEAN = _CLEAN.replace("hits AS (\n  SELECT\n", "hits AS (\n  SELECT partition, \"offset\",\n")

TOPIC_LOG_HITS_SQL = (
    "WITH " + _TOPIC_FORMATTED
    + ",\nkept AS (SELECT * FROM formatted WHERE ip <> '' AND length(url) > 10)," + _TOPIC_CLEAN
    + "\nSELECT * FROM hits"
)

DAILY_TYPE_TRAFFIC_SQL = _RAW_HITS + """
SELECT day, cmsType, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS traffic,
       count(DISTINCT cmsId) AS items
FROM hits WHERE day <> '' GROUP BY day, cmsType"""

HOURLY_VIDEO_VIEWS_SQL = _RAW_HITS + """
SELECT day, CAST(substr(time, 12, 2) AS INTEGER) AS hour, count(*) AS views,
       count(DISTINCT cmsId) AS videos
FROM hits WHERE cmsType = 'video' GROUP BY 1, 2"""

# Every 'weblog' record, formatted or as it came.
RELAYED_RECORDS_SQL = r"""
WITH raw AS (
  SELECT *, string_split(regexp_replace(try(decode(value)), ' +$', ''), ' ') AS t FROM topic_records WHERE topic = 'weblog'
),
fmt AS (
  SELECT *, coalesce(len(t) >= 12 AND length(t[12]) >= 2, false) AS ok,
         coalesce(epoch_ms(try_strptime(t[4] || ' ' || t[5], '[%d/%b/%Y:%H:%M:%S %z]')), 0) AS ms
  FROM raw
)
SELECT CASE WHEN ok THEN 'weblog-formatted' ELSE 'weblog-rejected' END AS topic, key,
       CASE WHEN ok THEN encode(concat_ws(chr(9), strftime(make_timestamp((ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S'),
                                          substr(t[12], 2, length(t[12]) - 2), t[10], t[1]))
            ELSE value END AS value,
       partition AS source_partition, "offset" AS source_offset
FROM fmt"""

#: Clean hits with the file that each came in.
_FILE_HITS = _RAW_HITS.replace("SELECT value,", "SELECT file_name, value,").replace(
    "SELECT t[1] AS ip", "SELECT file_name, t[1] AS ip").replace("SELECT strftime(", "SELECT file_name, strftime(").replace(
    "hits AS (\n  SELECT\n", "hits AS (\n  SELECT file_name,\n")

CLEAN_TABLE_GROWTH_SQL = _FILE_HITS + """,
loads AS (
  SELECT file_name[-14:-7] AS load_day, day, count(DISTINCT file_name) AS files, count(*) AS hits FROM hits GROUP BY 1, 2)
SELECT *, sum(hits) OVER (PARTITION BY day ORDER BY load_day)::BIGINT AS total FROM loads"""
