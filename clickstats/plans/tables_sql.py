"""The table and stream jobs' results stated as DuckDB SQL, to check them.

Inputs are views named after the tables.  Parameters are the jobs' defaults.
Members are read with DuckDB's JSON functions, students and words with its
string splitting, independently of the Spark code.
"""

# Well-formed member objects (one JSON object per line) and all lines.
_MEMBERS = """
member_lines AS (
  SELECT value,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM member_json
),
members AS (
  SELECT j IS NOT NULL AS ok,
         CAST(j->>'$.id' AS BIGINT) AS id, j->>'$.name' AS name, j->>'$.age' AS age,
         CAST(j->>'$.salary' AS BIGINT) AS salary,
         j->'$.address'->>'$.city' AS city, j->'$.address'->>'$.state' AS state,
         CASE WHEN regexp_full_match(j->>'$.age', '[+-]?[0-9]+') THEN TRY_CAST(j->>'$.age' AS BIGINT) END AS age_num
  FROM member_lines
)"""

_STUDENTS = """
student_fields AS (SELECT value, string_split(value, '|') AS f FROM student_lines),
students AS (
  SELECT CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS phone, f[4] AS email
  FROM student_fields
  WHERE value <> '' AND len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+')
        AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)"""

_WORDS = """
word_rows AS (
  SELECT event_time, arrival_time,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS w
  FROM word_lines WHERE line IS NOT NULL
),
words AS (SELECT event_time, arrival_time, unnest(w) AS word FROM word_rows)"""

MEMBERS_PER_AGE_SQL = "WITH " + _MEMBERS + """
SELECT age_num, count(*) AS n FROM members GROUP BY age_num"""

SALARY_STATS_BY_STATE_SQL = "WITH " + _MEMBERS + """
SELECT state, count(*) AS members, avg(salary) AS mean_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM members WHERE ok GROUP BY state"""

MEAN_SALARY_BY_STATE_SQL = "WITH " + _MEMBERS + """
SELECT state, avg(salary) AS mean_salary FROM members WHERE ok GROUP BY state"""

NESTED_MEMBER_FIELDS_SQL = "WITH " + _MEMBERS + """
SELECT id, name, city, state FROM members WHERE ok"""

MEMBER_NAMES_SQL = "WITH " + _MEMBERS + "\nSELECT name FROM members"

MEMBER_AGE_PLUS_TEN_SQL = "WITH " + _MEMBERS + "\nSELECT name, age_num, age_num + 10 AS age2 FROM members"

TEENAGE_MEMBERS_SQL = "WITH " + _MEMBERS + """
SELECT id, name, age_num FROM members WHERE age_num BETWEEN 13 AND 19"""

MEMBER_IDS_SQL = "WITH " + _MEMBERS + "\nSELECT id FROM members WHERE ok"

FAVORITE_NUMBER_SUMS_SQL = "WITH " + _MEMBERS + """,
arrays AS (
  SELECT CAST(j->'$.favorite_numbers' AS BIGINT[]) AS a FROM member_lines WHERE j IS NOT NULL
),
items AS (SELECT generate_subscripts(a, 1) - 1 AS pos, unnest(a) AS x FROM arrays WHERE a IS NOT NULL)
SELECT CAST(pos AS INTEGER) AS pos, CAST(coalesce(sum(x), 0) AS BIGINT) AS total, count(*) AS arrays
FROM items GROUP BY pos"""

MEMBERS_BY_SALARY_SQL = "WITH " + _MEMBERS + """
SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, id ASC NULLS FIRST, name ASC NULLS FIRST) AS pos,
       id, name, salary
FROM members WHERE ok"""

STUDENTS_ROWS_SQL = "WITH " + _STUDENTS + "\nSELECT * FROM students"

STUDENTS_MISSING_NAME_SQL = "WITH " + _STUDENTS + "\nSELECT * FROM students WHERE name IN ('', 'NULL')"

STUDENTS_NAMED_O_SQL = "WITH " + _STUDENTS + """
SELECT * FROM students WHERE length(name) > 0 AND substr(name, 1, 1) = 'O'"""

STUDENTS_BY_NAME_SQL = "WITH " + _STUDENTS + """
SELECT row_number() OVER (ORDER BY name, id DESC, phone, email) AS pos, id, name, phone, email
FROM students"""

STUDENTS_PER_NAME_SQL = "WITH " + _STUDENTS + "\nSELECT name, count(*) AS n FROM students GROUP BY name"

STUDENT_SELF_PAIRS_SQL = "WITH " + _STUDENTS + """
SELECT l.id AS l_id, l.name AS l_name, l.phone AS l_phone, l.email AS l_email,
       r.id AS r_id, r.name AS r_name, r.phone AS r_phone, r.email AS r_email
FROM students l JOIN students r ON l.id = r.id"""

_MEMBER_STUDENT = "WITH " + _MEMBERS + "," + _STUDENTS + """,
m AS (SELECT id, name AS member_name FROM members WHERE ok),
s AS (SELECT id, name AS student_name FROM students)"""

MEMBERS_LEFT_STUDENTS_SQL = _MEMBER_STUDENT + """
SELECT m.id, member_name, student_name FROM m LEFT JOIN s ON m.id = s.id"""

MEMBERS_RIGHT_STUDENTS_SQL = _MEMBER_STUDENT + """
SELECT s.id, member_name, student_name FROM m RIGHT JOIN s ON m.id = s.id"""

MEMBERS_FULL_STUDENTS_SQL = _MEMBER_STUDENT + """
SELECT coalesce(m.id, s.id) AS id, member_name, student_name FROM m FULL JOIN s ON m.id = s.id"""

SHARED_IDS_SQL = _MEMBER_STUDENT + """
SELECT DISTINCT s.id FROM s WHERE s.id IN (SELECT id FROM m WHERE id IS NOT NULL)"""

KEY_TIMES_NINE_PAIRS_SQL = """
WITH f AS (SELECT string_split(value, '|') AS f FROM student_lines),
r AS (
  SELECT f[1] AS k, f[2] AS name,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS n
  FROM f WHERE len(f) >= 2
)
SELECT CAST(a.n * 9 AS BIGINT) AS key9, b.name FROM r a JOIN r b ON a.k = b.k WHERE a.n > 3 AND b.n > 3"""

DEVICE_SIGNAL_FOLD_SQL = """
SELECT device_type, sum(signal) AS sum_signal, count(signal) AS n_signal, count(*) AS rows
FROM device_events GROUP BY device_type"""

DEVICE_TOP3_SIGNALS_SQL = """
SELECT device, CAST(rank AS INTEGER) AS rank, signal, event_time, guid FROM (
  SELECT *, row_number() OVER (PARTITION BY device
           ORDER BY signal DESC, event_time, guid, arrival_time) AS rank
  FROM device_events WHERE signal IS NOT NULL AND NOT isnan(signal))
WHERE rank <= 3"""

DEVICE_SIGNAL_LISTS_SQL = """
SELECT device, list_sort(list(signal) FILTER (WHERE signal IS NOT NULL)) AS signals,
       count(signal) AS n
FROM device_events GROUP BY device"""

LOG_LINE_TOTALS_SQL = """
SELECT count(*) AS lines, CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS chars,
       CAST(max(length(value)) AS BIGINT) AS longest
FROM access_lines"""

LINE_REPEATS_SQL = "SELECT value, count(*) AS n FROM access_lines GROUP BY value"

DISTINCT_FORMATTED_SQL = "SELECT DISTINCT value FROM formatted_lines"

WORD_FREQUENCIES_SQL = "WITH " + _WORDS + "\nSELECT word, count(*) AS n FROM words GROUP BY word"

LINE_TOKENS_SQL = """
WITH t AS (
  SELECT value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS t
  FROM access_lines
)
SELECT value, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token FROM t"""

ROWS_AND_VIEWS_PER_DAY_SQL = """
SELECT day, count(*) AS rows, sum(times) AS views FROM published_views GROUP BY day"""

TRAFFIC_AND_VIDEOS_PER_DAY_SQL = """
SELECT day, CAST(sum(traffic_sum) AS BIGINT) AS traffic, count(DISTINCT cms_id) AS videos
FROM published_traffic GROUP BY day"""

PUBLISHED_TOP5_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, id, day, cms_id, times FROM (
  SELECT *, row_number() OVER (ORDER BY times DESC, cms_id, id) AS rank
  FROM published_views WHERE day = '20240301')
WHERE rank <= 5"""

_IP_NUMBER = r"""
CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
      AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
     THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
        + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END"""

HIT_IP_NUMBERS_SQL = """
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM formatted_lines),
h AS (SELECT f[4] AS ip FROM f WHERE len(f) >= 4)
SELECT ip, """ + _IP_NUMBER + " AS ip_number FROM h"

HIT_IP_CITIES_SQL = """
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM formatted_lines),
h AS (SELECT f[4] AS ip FROM f WHERE len(f) >= 4),
n AS (SELECT ip, """ + _IP_NUMBER + """ AS ip_number FROM h)
SELECT n.ip, n.ip_number, coalesce(r.city, 'unknown') AS city
FROM n LEFT JOIN ip_cities r ON n.ip_number BETWEEN r.ip_start AND r.ip_end"""

STREAM_HITS_CITY_LEFT_SQL = """
WITH f AS (SELECT value, string_split(value, chr(9)) AS f FROM formatted_lines),
h AS (SELECT value, f[4] AS ip FROM f WHERE len(f) >= 4),
n AS (SELECT value, ip, """ + _IP_NUMBER + """ AS ip_number FROM h)
SELECT n.value, n.ip, r.city
FROM n LEFT JOIN ip_cities r ON n.ip_number BETWEEN r.ip_start AND r.ip_end"""

DEVICES_ABOVE_TEN_SQL = """
SELECT device, signal, event_time FROM device_events WHERE signal > 10"""

DEVICE_TYPE_RUNNING_STATS_SQL = """
SELECT device_type, count(*) AS readings, avg(signal) AS mean_signal
FROM device_events GROUP BY device_type"""

DEVICE_TOTAL_ROWS_SQL = """
SELECT count(*) AS total, count(signal) AS with_signal FROM device_events"""

READINGS_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 minute, event_time) AS window_start,
       time_bucket(INTERVAL 1 minute, event_time) + INTERVAL 1 minute AS window_end,
       count(*) AS events
FROM device_events GROUP BY 1, 2"""

SLIDING_WORD_COUNTS_SQL = "WITH " + _WORDS + """,
starts AS (
  SELECT time_bucket(INTERVAL 5 minute, event_time) AS s, word FROM words
  UNION ALL
  SELECT time_bucket(INTERVAL 5 minute, event_time) - INTERVAL 5 minute AS s, word FROM words
)
SELECT s AS window_start, s + INTERVAL 10 minute AS window_end, word, count(*) AS n
FROM starts GROUP BY s, word"""

PER_SECOND_WORD_COUNTS_SQL = "WITH " + _WORDS + """
SELECT date_trunc('second', arrival_time) AS batch_second, word, count(*) AS n
FROM words GROUP BY 1, 2"""

DEVICE_MEAN_SIGNAL_SQL = """
SELECT device, CASE WHEN bool_or(isnan(signal)) THEN 'NaN'::DOUBLE
                    ELSE avg(signal) END AS mean_signal,
       count(signal) AS n
FROM device_events GROUP BY device"""

DEVICE_LATEST_STATE_SQL = """
SELECT device, count(*) AS readings,
       max(event_time) AS last_event_time,
       arg_max(struct_pack(s := signal), (event_time, arrival_time, guid,
               coalesce(CASE WHEN isnan(signal) THEN 'inf'::DOUBLE ELSE signal END, '-inf'::DOUBLE))).s AS last_signal
FROM device_events GROUP BY device"""

TOPIC_PARTITION_PROGRESS_SQL = """
SELECT topic, partition, count(*) AS records, max("offset") AS max_offset,
       max(timestamp) AS last_timestamp
FROM topic_records GROUP BY topic, partition"""

EARLIEST_READING_PER_GUID_SQL = """
SELECT guid, device, device_type, signal, event_time, arrival_time FROM (
  SELECT *, row_number() OVER (PARTITION BY guid ORDER BY arrival_time) AS k FROM device_events)
WHERE k = 1"""

MEMBER_RECORDS_SQL = "WITH " + _MEMBERS + """
SELECT CASE WHEN j IS NULL THEN value END AS _corrupt_record,
       CASE WHEN json_type(json_extract(j, '$.address')) = 'OBJECT'
            THEN {'city': json_extract_string(j, '$.address.city'),
                  'state': json_extract_string(j, '$.address.state')} END AS address,
       json_extract_string(j, '$.age') AS age,
       CAST(json_extract(j, '$.favorite_numbers') AS BIGINT[]) AS favorite_numbers,
       CAST(json_extract_string(j, '$.id') AS BIGINT) AS id,
       json_extract_string(j, '$.name') AS name,
       CAST(json_extract_string(j, '$.salary') AS BIGINT) AS salary
FROM member_lines"""

MEMBER_FIELD_MAPS_SQL = "WITH " + _MEMBERS + """
SELECT id, MAP {'name': name, 'age': age, 'salary': CAST(salary AS VARCHAR)} AS fields
FROM members WHERE ok"""

COGROUPED_NAMES_SQL = _MEMBER_STUDENT + """,
sn AS (SELECT id, list_sort(list(student_name) FILTER (WHERE student_name IS NOT NULL)) AS student_names
       FROM s WHERE id IS NOT NULL GROUP BY id),
mn AS (SELECT id, list_sort(list(member_name) FILTER (WHERE member_name IS NOT NULL)) AS member_names
       FROM m WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(sn.id, mn.id) AS id, coalesce(student_names, []::VARCHAR[]) AS student_names,
       coalesce(member_names, []::VARCHAR[]) AS member_names
FROM sn FULL JOIN mn ON sn.id = mn.id"""

CHART_SERIES_SQL = """
WITH top AS (
  SELECT CAST(rank AS INTEGER) AS rank, CAST(cms_id AS VARCHAR) AS name, times AS value FROM (
    SELECT *, row_number() OVER (ORDER BY times DESC, cms_id, id) AS rank
    FROM published_views WHERE day = '20240301')
  WHERE rank <= 5
)
SELECT rank, name, value,
       CASE WHEN sum(value) OVER () <> 0 THEN value / sum(value) OVER () END AS share,
       CAST(to_json(list(struct_pack(name := name, value := value) ORDER BY rank) OVER ()) AS VARCHAR)
         AS series
FROM top"""

URL_SEGMENTS_SQL = r"""
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM formatted_lines),
u AS (SELECT f[2] AS url FROM f WHERE len(f) >= 2),
p AS (SELECT url, substr(url, instr(url, 'http://www.site.test/') + 21) AS path
      FROM u WHERE instr(url, 'http://www.site.test/') > 0),
s AS (SELECT url, CASE WHEN regexp_replace(path, '/+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(path, '/+$', ''), '/') END AS segs FROM p)
SELECT url, CAST(generate_subscripts(segs, 1) - 1 AS INTEGER) AS idx, unnest(segs) AS segment FROM s"""

DECODED_RECORDS_SQL = """
SELECT topic, partition, "offset", timestamp,
       CASE WHEN topic = 'weblog' THEN try(decode(key)) END AS key_text,
       CASE WHEN topic = 'notice' AND octet_length(key) = 4 THEN CAST(
         CASE WHEN CAST(('0x' || hex(key)) AS BIGINT) >= 2147483648
              THEN CAST(('0x' || hex(key)) AS BIGINT) - 4294967296
              ELSE CAST(('0x' || hex(key)) AS BIGINT) END AS INTEGER) END AS key_int,
       try(decode(value)) AS value_text
FROM topic_records"""

FORWARDED_LOG_RECORDS_SQL = """
SELECT encode(split_part(file_name, '/', 1)) AS key, encode(value) AS value, 'weblog' AS topic
FROM access_lines"""

DAILY_INTAKE_SQL = """
SELECT topic, partition, "offset",
  strftime(max("timestamp" + INTERVAL 8 HOUR) OVER (PARTITION BY topic, partition ORDER BY "offset"), '%Y%m%d') AS run_day,
  key, value
FROM topic_records"""
