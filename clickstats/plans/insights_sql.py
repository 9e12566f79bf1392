"""The results of the jobs in ``insights`` stated as DuckDB SQL over the input tables."""

from clickstats.plans.access_sql import _CLEAN, _FORMATTED, _RAW_HITS

_VISITOR_LINES = (
    _FORMATTED.replace("  FROM access_lines", "  FROM (SELECT DISTINCT value FROM access_lines)")
    .replace("  SELECT t[1] AS ip,", "  SELECT regexp_extract(t[7], '^[^?#]*\\?([^#]*?&)?uid=([^&#]*)', 2) AS visitor, t[1] AS ip,")
    .replace("  SELECT strftime(", "  SELECT visitor, strftime(")
)

PAGE_MOVES_SQL = (
    "WITH " + _VISITOR_LINES + ",\nkept AS (SELECT * FROM formatted WHERE ip <> '' AND length(url) > 10),"
    + _CLEAN.replace("hits AS (\n  SELECT\n", "hits AS (\n  SELECT visitor,\n") + """,
steps AS (
  SELECT lag(cmsType) OVER w AS from_type, lag(cmsId) OVER w AS from_id, cmsType AS to_type, cmsId AS to_id,
         epoch(CAST(time AS TIMESTAMP)) - epoch(lag(CAST(time AS TIMESTAMP)) OVER w) AS s
  FROM hits WHERE cmsType <> '' AND day <> '19700101' AND visitor <> ''
  WINDOW w AS (PARTITION BY visitor ORDER BY time, cmsType, cmsId)
)
SELECT from_type, from_id, to_type, to_id, count(*) AS moves, CAST(sum(s) AS BIGINT) AS stay_seconds
FROM steps WHERE s <= 1800 GROUP BY ALL""")

VIDEO_HISTORY_SQL = _RAW_HITS + """,
views AS (
  SELECT cmsId, date_diff('day', strptime(day, '%Y%m%d'), TIMESTAMP '2024-03-14') AS ago, count(*) AS n
  FROM hits WHERE cmsType = 'video' AND day BETWEEN '20240307' AND '20240314' GROUP BY ALL
)
SELECT CAST(coalesce(sum(n) FILTER (ago = 0), 0) AS DOUBLE) AS label,
       coalesce(list(CAST(ago AS INTEGER) ORDER BY ago) FILTER (ago > 0), []) AS indices,
       coalesce(list(CAST(n AS DOUBLE) ORDER BY ago) FILTER (ago > 0), []) AS values
FROM views GROUP BY cmsId"""

REPORT_AUDIT_SQL = _RAW_HITS + """,
v AS (SELECT * FROM hits WHERE cmsType = 'video' AND day NOT IN ('', '19700101')),
c AS (SELECT day, city, cmsId, count(*) AS times,
             row_number() OVER (PARTITION BY day, city ORDER BY count(*) DESC, cmsId) AS rk
      FROM v GROUP BY day, city, cmsId),
due AS (
  SELECT 'views' AS report, day, NULL AS city, cmsId AS cms_id, count(*) AS computed, 0 AS rk FROM v GROUP BY day, cmsId
  UNION ALL SELECT 'city', day, city, cmsId, times, rk FROM c WHERE rk <= 3
  UNION ALL SELECT 'traffic', day, NULL, cmsId, CAST(sum(traffic) AS BIGINT), 0 FROM v GROUP BY day, cmsId
),
stored AS (
  SELECT 'views' AS report, day, NULL AS city, cms_id, times AS value, 0 AS rk FROM published_views
  UNION ALL SELECT 'city', day, city, cms_id, times, times_rank FROM published_city_views
  UNION ALL SELECT 'traffic', day, NULL, cms_id, traffic_sum, 0 FROM published_traffic
),
keys AS (SELECT report, day, city, cms_id FROM due UNION SELECT report, day, city, cms_id FROM stored),
counted AS (
  SELECT k.*, count(s.report) AS published, any_value(d.computed) AS computed,
         count(*) FILTER (s.value = d.computed AND s.rk = d.rk) AS matching
  FROM keys k
  LEFT JOIN due d ON (k.report, k.day, coalesce(k.city, ''), k.cms_id) = (d.report, d.day, coalesce(d.city, ''), d.cms_id)
  LEFT JOIN stored s ON (k.report, k.day, coalesce(k.city, ''), k.cms_id) = (s.report, s.day, coalesce(s.city, ''), s.cms_id)
  GROUP BY ALL
)
SELECT *, CASE WHEN published = 0 THEN 'missing' WHEN computed IS NULL THEN 'unfounded'
               WHEN published > 1 THEN 'repeated' WHEN matching = 0 THEN 'wrong' ELSE 'ok' END AS status
FROM counted"""


VISITOR_RETENTION_SQL = (
    "WITH " + _VISITOR_LINES.replace("(SELECT DISTINCT value FROM access_lines)", "access_lines")
    + ",\nkept AS (SELECT * FROM formatted WHERE ip <> '' AND length(url) > 10),"
    + _CLEAN.replace("hits AS (\n  SELECT\n", "hits AS (\n  SELECT visitor,\n") + """,
visits AS (
  SELECT DISTINCT visitor, strptime(day, '%Y%m%d') AS day FROM hits WHERE day NOT IN ('', '19700101') AND visitor <> ''
), since AS (
  SELECT *, min(day) OVER (PARTITION BY visitor) AS first FROM visits
), cohorts AS (
  SELECT first, count(DISTINCT visitor) AS cohort FROM since GROUP BY first
)
SELECT strftime(first, '%Y%m%d') AS first_day, date_diff('day', first, day)::INTEGER AS days_later, count(*) AS visitors,
       any_value(cohort) AS cohort, count(*) / any_value(cohort) AS share
FROM since JOIN cohorts USING (first) GROUP BY first, day""")
