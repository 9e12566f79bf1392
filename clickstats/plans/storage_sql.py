"""The storage jobs' results stated as DuckDB SQL over the input tables."""

from clickstats.plans.access_sql import SCAN_PARTITIONED_DAY_SQL
from clickstats.plans.tables_sql import _MEMBERS

CONVERTED_FORMATS_SQL = """
SELECT f.format, p.id, p.day, p.city, p.cms_id, p.times, p.times_rank
FROM published_city_views p, (VALUES ('json'), ('csv'), ('orc')) f(format)"""

SAVED_TABLES_SQL = """
SELECT k.kind, v.id, v.day, v.cms_id, v.times
FROM published_views v, (VALUES ('external'), ('managed')) k(kind)"""

JDBC_ROUNDTRIP_SQL = "SELECT id, day, cms_id, times FROM published_views"

BUCKETED_TABLE_SQL = SCAN_PARTITIONED_DAY_SQL

EXPORTED_MEMBERS_SQL = "WITH " + _MEMBERS + """
SELECT j->>'$.name' AS name, CAST(j->'$.favorite_numbers' AS BIGINT[]) AS favorite_numbers
FROM member_lines WHERE j IS NOT NULL"""

BYTES_PER_VIEW_SQL = """
WITH v AS (SELECT * FROM published_views QUALIFY row_number() OVER (PARTITION BY day, cms_id ORDER BY id DESC) = 1),
     t AS (SELECT * FROM published_traffic QUALIFY row_number() OVER (PARTITION BY day, cms_id ORDER BY id DESC) = 1)
SELECT day, cms_id, times, traffic_sum, CASE WHEN times <> 0 THEN traffic_sum::DOUBLE / times END AS bytes_per_view
FROM v JOIN t USING (day, cms_id)"""
