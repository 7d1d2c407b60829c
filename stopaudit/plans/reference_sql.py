"""Reference SQL (DuckDB dialect) stating what the named jobs return, over views of the input tables.

The views are named like the input tables (``traffic_stops``, ``crime_reports``,
``crime_sheet_cells``). Tests run these statements with DuckDB on small tables and compare the
rows with the Spark jobs.
"""

# Stops of the studied races with recorded outcome, known hour and age; copies once.
PREPARED_STOPS_SQL = """
WITH s AS (SELECT DISTINCT * FROM traffic_stops)
SELECT stop_id, year, month, day_of_week, CAST(hour AS INTEGER) AS hour, city, subject_race, subject_sex,
       subject_age, reason_for_stop, search_conducted, outcome, arrested
FROM s
WHERE subject_race IN ('black', 'white', 'hispanic', 'asian/pacific islander')
  AND NOT outcome_missing AND hour IS NOT NULL AND subject_age IS NOT NULL
"""

_P = "WITH p AS (" + PREPARED_STOPS_SQL + ")\n"

# Yearly crime rates per 1,000 residents.
CRIME_RATES_SQL = """
SELECT city, year, population,
       CASE WHEN population = 0 THEN NULL ELSE violent_crime / population * 1000 END AS violent_crime_rate,
       CASE WHEN population = 0 THEN NULL ELSE property_crime / population * 1000 END AS property_crime_rate
FROM crime_reports
"""

_R = "r AS (" + CRIME_RATES_SQL + ")\n"

# Prepared stops with city-year rates, gaps filled with the city's mean yearly rate.
ENRICHED_STOPS_SQL = _P + ", " + _R + """
, m AS (SELECT city, avg(violent_crime_rate) AS mv, avg(property_crime_rate) AS mp FROM r GROUP BY city)
SELECT p.stop_id, p.city, p.year, p.subject_race, p.arrested,
       coalesce(r.violent_crime_rate, m.mv) AS violent_crime_rate,
       coalesce(r.property_crime_rate, m.mp) AS property_crime_rate
FROM p LEFT JOIN r ON p.city = r.city AND p.year = r.year LEFT JOIN m ON p.city = m.city
"""

# Size of the prepared data.
DATASET_SUMMARY_SQL = _P + """
SELECT count(*) AS stops, count(DISTINCT city) AS cities, min(year) AS min_year, max(year) AS max_year,
       100 * avg(CAST(arrested AS DOUBLE)) AS arrest_rate_pct FROM p
"""

# Arrest rate and 95% half-width by race.
ARREST_RATE_BY_RACE_SQL = _P + """
, g AS (SELECT subject_race, count(*) AS n, avg(CAST(arrested AS DOUBLE)) AS q FROM p GROUP BY subject_race)
SELECT subject_race,
       CAST(list_position(['black', 'white', 'hispanic', 'asian/pacific islander'], subject_race) AS INTEGER) AS race_rank,
       100 * q AS rate, 100 * 1.96 * sqrt(q * (1 - q) / n) AS ci, n
FROM g
"""

# Arrest rate and half-width by race within each reason, groups of at least 200 stops.
ARREST_RATE_BY_REASON_SQL = _P + """
, g AS (SELECT reason_for_stop, subject_race, count(*) AS n, avg(CAST(arrested AS DOUBLE)) AS q
        FROM p WHERE reason_for_stop IS NOT NULL GROUP BY reason_for_stop, subject_race)
SELECT reason_for_stop, subject_race,
       CAST(list_position(['black', 'white', 'hispanic', 'asian/pacific islander'], subject_race) AS INTEGER) AS race_rank,
       100 * q AS rate, 100 * 1.96 * sqrt(q * (1 - q) / n) AS ci, n
FROM g WHERE n >= 200
"""

# City-by-race arrest rate matrix for the studied cities.
ARREST_RATE_MATRIX_SQL = _P + """
SELECT city,
       CAST(list_position(['Marrowgate', 'Quillport', 'Tansy Ridge', 'Vellmoor', 'Oxhollow', 'Carrow-Bend'], city) AS INTEGER) AS city_rank,
       100 * avg(CASE WHEN subject_race = 'black' THEN CAST(arrested AS DOUBLE) END) AS black,
       100 * avg(CASE WHEN subject_race = 'white' THEN CAST(arrested AS DOUBLE) END) AS white,
       100 * avg(CASE WHEN subject_race = 'hispanic' THEN CAST(arrested AS DOUBLE) END) AS hispanic,
       100 * avg(CASE WHEN subject_race = 'asian/pacific islander' THEN CAST(arrested AS DOUBLE) END) AS asian_pacific_islander
FROM p WHERE city IN ('Marrowgate', 'Quillport', 'Tansy Ridge', 'Vellmoor', 'Oxhollow', 'Carrow-Bend')
GROUP BY city
"""

# Search rate by race.
SEARCH_RATE_BY_RACE_SQL = _P + """
SELECT subject_race,
       CAST(list_position(['black', 'white', 'hispanic', 'asian/pacific islander'], subject_race) AS INTEGER) AS race_rank,
       count(*) AS stops, count(*) FILTER (WHERE search_conducted) AS searched,
       100 * avg(CAST(search_conducted AS DOUBLE)) AS search_rate
FROM p GROUP BY subject_race
"""

# Stops and arrests per city-year beside the reported crime rates.
CITY_YEAR_CONTEXT_SQL = _P + ", " + _R + """
, g AS (SELECT city, year, count(*) AS stops, count(*) FILTER (WHERE arrested) AS arrests,
               100 * avg(CAST(arrested AS DOUBLE)) AS arrest_rate FROM p GROUP BY city, year)
SELECT g.city, g.year, g.stops, g.arrests, g.arrest_rate, r.violent_crime_rate, r.property_crime_rate
FROM g JOIN r ON g.city = r.city AND g.year = r.year
"""

# Stops per recorded outcome with display labels.
OUTCOME_DISTRIBUTION_SQL = _P + """
, g AS (SELECT outcome, count(*) AS stops FROM p WHERE outcome IS NOT NULL AND outcome <> 'nan' GROUP BY outcome)
SELECT outcome,
       CASE lower(outcome) WHEN 'warning' THEN 'Warning' WHEN 'citation' THEN 'Citation' WHEN 'arrest' THEN 'Arrest'
            ELSE array_to_string(list_transform(regexp_extract_all(lower(replace(outcome, '_', ' ')), '\\pL+|\\PL'),
                                                lambda x: upper(x[1]) || x[2:]), '') END AS label,
       stops, stops / sum(stops) OVER () AS share
FROM g
"""

# The eight most frequent reasons.
TOP_REASONS_SQL = _P + """
, g AS (SELECT reason_for_stop, count(*) AS stops FROM p WHERE reason_for_stop IS NOT NULL GROUP BY reason_for_stop)
SELECT CAST(row_number() OVER (ORDER BY stops DESC, reason_for_stop) AS INTEGER) AS rank, reason_for_stop, stops
FROM g QUALIFY rank <= 8
"""

# Every distinct reason with stops and arrests.
REASON_COUNTS_SQL = _P + """
SELECT reason_for_stop, count(*) AS stops, count(*) FILTER (WHERE arrested) AS arrests FROM p GROUP BY reason_for_stop
"""

# Stops and arrests by season.
SEASON_COUNTS_SQL = _P + """
SELECT CASE WHEN month BETWEEN 3 AND 5 THEN 'Spring' WHEN month BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Winter' END AS season,
       count(*) AS stops, count(*) FILTER (WHERE arrested) AS arrests, 100 * avg(CAST(arrested AS DOUBLE)) AS arrest_rate
FROM p GROUP BY season
"""

# Stops and arrest rate per weekday and hour.
HOUR_WEEKDAY_COUNTS_SQL = _P + """
SELECT day_of_week, hour, count(*) AS stops, 100 * avg(CAST(arrested AS DOUBLE)) AS arrest_rate
FROM p GROUP BY day_of_week, hour
"""

# First ten crime rows in city, year order.
CRIME_PREVIEW_SQL = "WITH " + _R + """
SELECT CAST(row_number() OVER (ORDER BY city, year) AS INTEGER) AS position, city, year, population,
       violent_crime_rate, property_crime_rate
FROM r QUALIFY position <= 10
"""

# Crime table size.
CRIME_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT city) AS cities, min(year) AS min_year, max(year) AS max_year
FROM crime_reports
"""

# Mean yearly rates per studied city.
CRIME_AVG_BY_CITY_SQL = "WITH " + _R + """
, g AS (SELECT city, count(*) AS years, avg(violent_crime_rate) AS v, avg(property_crime_rate) AS pr FROM r
        WHERE city IN ('Marrowgate', 'Quillport', 'Tansy Ridge', 'Vellmoor', 'Oxhollow', 'Carrow-Bend') GROUP BY city)
SELECT city,
       CAST(list_position(['Marrowgate', 'Quillport', 'Tansy Ridge', 'Vellmoor', 'Oxhollow', 'Carrow-Bend'], city) AS INTEGER) AS city_rank,
       years, v AS avg_violent_rate, pr AS avg_property_rate,
       round_even(v, 1) AS avg_violent_rate_1dp, round_even(pr, 1) AS avg_property_rate_1dp
FROM g
"""

# City-years missing inside each city's reported span.
CRIME_YEAR_GAPS_SQL = """
WITH s AS (SELECT city, min(year) AS lo, max(year) AS hi FROM crime_reports GROUP BY city),
     e AS (SELECT city, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM s)
SELECT e.city, e.year FROM e ANTI JOIN crime_reports c ON e.city = c.city AND e.year = c.year
"""

# Lateness of stop records per city and stop year.
LATE_ARRIVAL_REPORT_SQL = """
WITH s AS (SELECT DISTINCT stop_id, city, year, stop_date, recorded_at FROM traffic_stops),
     d AS (SELECT *, CAST(floor(epoch_us(recorded_at - CAST(stop_date AS TIMESTAMP)) / 86400000000.0) AS INTEGER) AS dd FROM s)
SELECT city, year, count(*) AS stops, count(*) FILTER (WHERE dd > 30) AS late_stops, max(dd) AS max_delay_days,
       count(*) FILTER (WHERE dd > 30) / count(*) AS late_share
FROM d GROUP BY city, year
"""

# Spellings that differ only in case or blanks.
TEXT_VARIANT_REPORT_SQL = """
WITH s AS (SELECT DISTINCT stop_id, subject_race, reason_for_stop, outcome FROM traffic_stops),
     v AS (SELECT 'subject_race' AS column_name, subject_race AS raw_value FROM s
           UNION ALL SELECT 'reason_for_stop', reason_for_stop FROM s
           UNION ALL SELECT 'outcome', outcome FROM s),
     c AS (SELECT column_name, raw_value, count(*) AS rows,
                  trim(regexp_replace(lower(raw_value), '\\s+', ' ', 'g')) AS normalized
           FROM v WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value)
SELECT column_name, raw_value, normalized, rows FROM c
WHERE (column_name, normalized) IN (SELECT (column_name, normalized) FROM c GROUP BY column_name, normalized HAVING count(*) >= 2)
"""

# Disagreements between arrest flag, outcome text and missing marker per city.
OUTCOME_CONSISTENCY_SQL = """
WITH s AS (SELECT DISTINCT stop_id, city, outcome, outcome_missing, arrested FROM traffic_stops),
     o AS (SELECT *, lower(trim(outcome)) AS o FROM s)
SELECT city, count(*) AS stops,
       count(*) FILTER (WHERE (arrested AND coalesce(o <> 'arrest', TRUE)) OR (NOT arrested AND coalesce(o = 'arrest', FALSE))) AS arrest_mismatch,
       count(*) FILTER (WHERE (outcome_missing AND NOT (o IS NULL OR o = 'nan')) OR (NOT outcome_missing AND (o IS NULL OR o = 'nan'))) AS missing_mismatch
FROM o GROUP BY city
"""

# Stops and arrests per statute code.
VIOLATION_CODE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT stop_id, violation, arrested FROM traffic_stops WHERE violation IS NOT NULL),
     parts AS (SELECT stop_id, arrested, regexp_replace(unnest(string_split(violation, ';')), '^\\s+|\\s+$', '', 'g') AS code FROM s),
     c AS (SELECT DISTINCT stop_id, arrested, code FROM parts WHERE regexp_full_match(code, '[A-Z]{2}-[0-9]+\\.[0-9]+'))
SELECT code, count(*) AS stops, count(*) FILTER (WHERE arrested) AS arrests FROM c GROUP BY code
"""

# Stop profile per officer.
OFFICER_STOP_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT stop_id, officer_id, city, search_conducted, arrested, stop_date FROM traffic_stops
           WHERE officer_id IS NOT NULL),
     pc AS (SELECT officer_id, city, count(*) AS n FROM s GROUP BY officer_id, city),
     mc AS (SELECT officer_id, arg_min(city, (-n, city)) AS city FROM pc GROUP BY officer_id)
SELECT s.officer_id, mc.city, count(*) AS stops, count(*) FILTER (WHERE search_conducted) AS searches, count(*) FILTER (WHERE arrested) AS arrests,
       CASE WHEN count(arrested) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE arrested) / count(arrested) END AS arrest_rate,
       min(stop_date) AS first_stop, max(stop_date) AS last_stop
FROM s JOIN mc ON s.officer_id = mc.officer_id GROUP BY s.officer_id, mc.city
"""

# Clean stop table after re-delivery collapse and validation.
STOP_RECORDS_LOAD_SQL = """
SELECT DISTINCT * FROM traffic_stops
WHERE NOT (subject_age IS NOT NULL AND (subject_age < 10 OR subject_age > 100))
  AND NOT (hour IS NOT NULL AND (hour < 0 OR hour > 23))
  AND NOT (recorded_at < CAST(stop_date AS TIMESTAMP))
"""

# Reasons outside the top eight folded into 'Other'.
REASON_FOLDED_SQL = _P + """
, t AS (SELECT reason_for_stop FROM p WHERE reason_for_stop IS NOT NULL GROUP BY reason_for_stop
        ORDER BY count(*) DESC, reason_for_stop LIMIT 8)
SELECT stop_id, reason_for_stop,
       CASE WHEN reason_for_stop IN (SELECT reason_for_stop FROM t) THEN reason_for_stop ELSE 'Other' END AS reason_cat
FROM p
"""

# Prepared stops without the excluded reason (null kept).
EXCLUDE_REASON_SQL = _P + """
SELECT stop_id, reason_for_stop, arrested FROM p WHERE reason_for_stop IS DISTINCT FROM 'Driving While Impaired'
"""

# Per-city distinct stops and arrests (the streaming count's final state).
ARREST_RATE_BY_CITY_SQL = """
WITH s AS (SELECT DISTINCT stop_id, city, arrested FROM traffic_stops)
SELECT city, count(*) AS stops, count(*) FILTER (WHERE arrested) AS arrests,
       100.0 * count(*) FILTER (WHERE arrested) / count(arrested) AS arrest_rate
FROM s GROUP BY city
"""

# Accepted and too-late stops per city and stop month.
MONTHLY_STOP_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT stop_id, city, stop_date, recorded_at FROM traffic_stops),
     m AS (SELECT *, CAST(date_trunc('month', stop_date) AS DATE) AS month_start,
                  recorded_at < CAST(last_day(stop_date) + INTERVAL 60 DAY AS TIMESTAMP) AS ok FROM s)
SELECT city, month_start, count(*) FILTER (WHERE ok) AS stops, count(*) FILTER (WHERE NOT ok) AS too_late FROM m GROUP BY city, month_start
"""

# Distinct stops with their delivered columns (the streaming ingest's final table).
STOP_STREAM_INGEST_SQL = """
SELECT DISTINCT stop_id, stop_date, city, subject_race, reason_for_stop, outcome, arrested, recorded_at FROM traffic_stops
"""

# Prepared stops as stored in the partitioned export.
PARTITIONED_EXPORT_SQL = _P + """
SELECT stop_id, year, city, subject_race, arrested FROM p
"""

# Race-blind classifier rows: reason, city and weekday coded by sorted position, null last.
LABEL_ENCODED_SQL = _P + ", " + _R + """
, m AS (SELECT city, avg(violent_crime_rate) AS mv FROM r GROUP BY city),
e AS (SELECT p.*, coalesce(r.violent_crime_rate, m.mv) AS violent_crime_rate
      FROM p LEFT JOIN r ON p.city = r.city AND p.year = r.year LEFT JOIN m ON p.city = m.city
      WHERE p.reason_for_stop IS DISTINCT FROM 'Driving While Impaired' AND p.arrested IS NOT NULL),
cr AS (SELECT reason_for_stop AS v, row_number() OVER (ORDER BY reason_for_stop) - 1 AS c
       FROM (SELECT DISTINCT reason_for_stop FROM e WHERE reason_for_stop IS NOT NULL)),
cc AS (SELECT city AS v, row_number() OVER (ORDER BY city) - 1 AS c FROM (SELECT DISTINCT city FROM e WHERE city IS NOT NULL)),
cd AS (SELECT day_of_week AS v, row_number() OVER (ORDER BY day_of_week) - 1 AS c
       FROM (SELECT DISTINCT day_of_week FROM e WHERE day_of_week IS NOT NULL))
SELECT e.stop_id, CAST(e.subject_age AS DOUBLE) AS subject_age,
       CAST(coalesce(cr.c, (SELECT count(*) FROM cr)) AS DOUBLE) AS reason_enc,
       CAST(coalesce(cc.c, (SELECT count(*) FROM cc)) AS DOUBLE) AS city_enc,
       CAST(e.hour AS DOUBLE) AS hour, CAST(e.year AS DOUBLE) AS year, CAST(e.month AS DOUBLE) AS month,
       CAST(coalesce(cd.c, (SELECT count(*) FROM cd)) AS DOUBLE) AS dow_enc, e.violent_crime_rate,
       CASE WHEN e.arrested THEN 1 ELSE 0 END AS label
FROM e LEFT JOIN cr ON e.reason_for_stop = cr.v LEFT JOIN cc ON e.city = cc.v LEFT JOIN cd ON e.day_of_week = cd.v
"""

# Each officer's arrests beside the mean arrest share of the other officers' stops of the same kind.
OFFICER_PEERS_SQL = """
WITH s AS (SELECT DISTINCT stop_id, officer_id, city, year, reason_for_stop, CAST(arrested AS INTEGER) AS y
           FROM traffic_stops WHERE officer_id IS NOT NULL AND arrested IS NOT NULL),
x AS (SELECT a.stop_id, a.officer_id, a.y, avg(b.y) AS p FROM s a JOIN s b ON a.city = b.city AND a.year = b.year
      AND a.reason_for_stop IS NOT DISTINCT FROM b.reason_for_stop AND a.officer_id <> b.officer_id GROUP BY ALL)
SELECT officer_id, count(*) AS stops, sum(y) AS arrests, sum(p) AS expected_arrests, sqrt(sum(p * (1 - p))) AS spread,
       CASE WHEN sum(p) > 0 THEN sum(y) / sum(p) END AS arrest_ratio FROM x GROUP BY officer_id
"""

# Odds of arrest between races, pooled over city, year and reason.
ADJUSTED_ODDS_SQL = _P + """
, c AS (SELECT city, year, reason_for_stop AS w, subject_race AS g, sum(CAST(arrested AS INTEGER)) AS y, sum(1 - CAST(arrested AS INTEGER)) AS z
        FROM p WHERE arrested IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT city, year, w FROM c),
g AS (SELECT unnest(['black', 'white', 'hispanic', 'asian/pacific islander']) AS g),
t AS (SELECT i.g AS i, j.g AS j, coalesce(u.y, 0) AS a, coalesce(u.z, 0) AS b, coalesce(v.y, 0) AS c, coalesce(v.z, 0) AS d
      FROM g i JOIN g j ON i.g <> j.g CROSS JOIN k
      LEFT JOIN c u ON u.g = i.g AND u.city = k.city AND u.year = k.year AND u.w IS NOT DISTINCT FROM k.w
      LEFT JOIN c v ON v.g = j.g AND v.city = k.city AND v.year = k.year AND v.w IS NOT DISTINCT FROM k.w),
m AS (SELECT i, j, a * d / (a + b + c + d) AS r, b * c / (a + b + c + d) AS s, (a + d) / (a + b + c + d) AS p, (b + c) / (a + b + c + d) AS q
      FROM t WHERE a + b + c + d > 0),
o AS (SELECT i, j, sum(r) AS r, sum(s) AS s, sum(p * r) / (2 * sum(r) ^ 2) + sum(p * s + q * r) / (2 * sum(r) * sum(s)) + sum(q * s) / (2 * sum(s) ^ 2) AS v
      FROM m GROUP BY i, j)
SELECT i AS subject_race, j AS baseline_race, CASE WHEN r > 0 AND s > 0 THEN r / s END AS odds_ratio,
       CASE WHEN r > 0 AND s > 0 THEN r / s * exp(-1.96 * sqrt(v)) END AS or_ci_lower, CASE WHEN r > 0 AND s > 0 THEN r / s * exp(1.96 * sqrt(v)) END AS or_ci_upper
FROM o
"""

# Cities of prepared stops that never occur among the crime rows.
CITIES_WITHOUT_CRIME_SQL = _P + """
SELECT city, count(*) AS stops FROM p WHERE city NOT IN (SELECT city FROM crime_reports) GROUP BY city
"""

# State spreadsheets none of whose lines begins with 'City'.
REJECTED_FILES_SQL = """
SELECT file_name FROM crime_sheet_cells WHERE file_name ILIKE '%north%'
GROUP BY file_name HAVING count(*) FILTER (WHERE trim(cells[1]) = 'City') = 0
"""

# Stop records with an impossible age, hour or recording time, and the first of these that applies.
QUARANTINE_SQL = """
SELECT * FROM (SELECT DISTINCT *, CASE WHEN subject_age < 10 OR subject_age > 100 THEN 'age' WHEN hour < 0 OR hour > 23 THEN 'hour'
                                  WHEN recorded_at < CAST(stop_date AS TIMESTAMP) THEN 'recorded_before_stop' END AS reason FROM traffic_stops)
WHERE reason IS NOT NULL
"""

# Shifts: an officer's stops by hour, cut where more than eight hours lie between two.
OFFICER_SHIFTS_SQL = """
WITH s AS (SELECT DISTINCT stop_id, officer_id, date_diff('day', DATE '1970-01-01', stop_date) * 24 + CAST(hour AS INT) AS t, search_conducted, arrested
           FROM traffic_stops WHERE officer_id IS NOT NULL AND hour BETWEEN 0 AND 23),
b AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY officer_id ORDER BY t) <= 8 THEN 0 ELSE 1 END AS begins FROM s),
k AS (SELECT *, sum(begins) OVER (PARTITION BY officer_id ORDER BY t) AS shift FROM b)
SELECT officer_id, DATE '1970-01-01' + CAST(min(t) // 24 AS INT) AS start_date, min(t) % 24 AS start_hour, max(t) - min(t) AS hours, count(*) AS stops,
       count(*) FILTER (WHERE search_conducted) AS searches, count(*) FILTER (WHERE arrested) AS arrests
FROM k GROUP BY officer_id, shift
"""

# Rules of one or two codes and a further one, over all stops that cite them together.
CODES_CITED_TOGETHER_SQL = r"""
WITH c AS (SELECT DISTINCT stop_id, arrested, regexp_replace(part, '^\s+|\s+$', '', 'g') AS code
           FROM (SELECT stop_id, arrested, unnest(string_split(violation, ';')) AS part FROM traffic_stops)),
k AS (SELECT * FROM c WHERE regexp_matches(code, '^[A-Z]{2}-[0-9]+\.[0-9]+$')),
one AS (SELECT code, count(*) AS n FROM k GROUP BY code),
two AS (SELECT x.code || '; ' || y.code AS given, count(*) AS n FROM k x JOIN k y USING (stop_id) WHERE x.code < y.code GROUP BY 1),
r AS (SELECT x.code AS given, z.code, count(*) AS stops, count(*) FILTER (WHERE x.arrested) AS arrests
      FROM k x JOIN k z USING (stop_id) WHERE x.code <> z.code GROUP BY 1, 2
      UNION ALL
      SELECT x.code || '; ' || y.code, z.code, count(*), count(*) FILTER (WHERE x.arrested)
      FROM k x JOIN k y USING (stop_id) JOIN k z USING (stop_id) WHERE x.code < y.code AND z.code NOT IN (x.code, y.code) GROUP BY 1, 2)
SELECT given, r.code, stops, stops / g.n AS confidence, (stops / g.n) / (one.n / (SELECT count(DISTINCT stop_id) FROM k)) AS lift, arrests
FROM r JOIN (SELECT code AS given, n FROM one UNION ALL SELECT * FROM two) g USING (given) JOIN one ON one.code = r.code WHERE stops >= 10
"""

# Stops released with all traits, without age, without sex too, without race too, or not at all.
PUBLIC_RELEASE_SQL = _P + """
, t AS (SELECT reason_for_stop AS r FROM p WHERE reason_for_stop IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8),
a AS (SELECT city, year, subject_race, subject_sex, CAST(floor(subject_age / 10) * 10 AS INT) AS age_band,
             CASE WHEN reason_for_stop IN (SELECT r FROM t) THEN reason_for_stop ELSE 'Other' END AS reason_cat, search_conducted, arrested FROM p),
a1 AS (SELECT *, count(*) OVER (PARTITION BY city, year, subject_race, subject_sex, age_band) AS n FROM a),
a2 AS (SELECT * REPLACE (CAST(NULL AS INT) AS age_band, count(*) OVER (PARTITION BY city, year, subject_race, subject_sex) AS n) FROM a1 WHERE n < 10),
a3 AS (SELECT * REPLACE (CAST(NULL AS TEXT) AS subject_sex, count(*) OVER (PARTITION BY city, year, subject_race) AS n) FROM a2 WHERE n < 10),
a4 AS (SELECT * REPLACE (CAST(NULL AS TEXT) AS subject_race, count(*) OVER (PARTITION BY city, year) AS n) FROM a3 WHERE n < 10)
SELECT * EXCLUDE (n) FROM (SELECT * FROM a1 UNION ALL SELECT * FROM a2 UNION ALL SELECT * FROM a3 UNION ALL SELECT * FROM a4) WHERE n >= 10
"""
