-- Mean over the previous two rest days or five business days of the same type.
WITH sheets AS (
  SELECT file, sheet, max(site_id) AS site_id, max(visible::INT) AS vis,
         max(value) FILTER (WHERE "row" = 0 AND col = 1) AS b1,
         max(value) FILTER (WHERE "row" = 0 AND col = 4) AS e1,
         max(value) FILTER (WHERE "row" = 1 AND col = 9) AS j2
  FROM attendance_cells GROUP BY file, sheet
), used AS (
  SELECT site_id, file, sheet,
         CASE WHEN e1 IN ('PrePay', 'Pre-Pay') THEN 'early' WHEN j2 IN ('PrePay', 'Pre-Pay') THEN 'late' ELSE 'plain' END AS layout
  FROM sheets WHERE vis = 1 AND b1 = 'Day'
), placed AS (
  SELECT u.site_id, c.file, c.sheet, c."row" AS sheet_row, c.value,
    CASE WHEN u.layout = 'plain' THEN CASE WHEN c.col <= 15 THEN c.col END
         WHEN u.layout = 'early' THEN CASE WHEN c.col < 4 THEN c.col WHEN c.col > 4 AND c.col <= 16 THEN c.col - 1 END
         ELSE CASE WHEN c.col < 9 THEN c.col WHEN c.col > 9 AND c.col <= 16 THEN c.col - 1 END END AS p
  FROM attendance_cells c JOIN used u ON c.file = u.file AND c.sheet = u.sheet
  WHERE c."row" BETWEEN 2 AND 34
), wide AS (
  SELECT site_id, file, sheet, sheet_row,
    max(value) FILTER (WHERE p = 0) AS f_date, max(value) FILTER (WHERE p = 1) AS f_day,
    max(value) FILTER (WHERE p = 2) AS c1, max(value) FILTER (WHERE p = 3) AS c2, max(value) FILTER (WHERE p = 4) AS c3,
    max(value) FILTER (WHERE p = 5) AS c4, max(value) FILTER (WHERE p = 6) AS c5, max(value) FILTER (WHERE p = 7) AS c6,
    max(value) FILTER (WHERE p = 8) AS c7, max(value) FILTER (WHERE p = 9) AS c8, max(value) FILTER (WHERE p = 10) AS c9,
    max(value) FILTER (WHERE p = 11) AS c10, max(value) FILTER (WHERE p = 12) AS c11, max(value) FILTER (WHERE p = 13) AS c12,
    max(value) FILTER (WHERE p = 14) AS f_total, max(value) FILTER (WHERE p = 15) AS happenings
  FROM placed WHERE p IS NOT NULL GROUP BY ALL
), kept AS (SELECT * FROM wide WHERE f_day IS NOT NULL AND c1 IS NOT NULL),
parsed AS (
  SELECT *,
    coalesce(CASE WHEN regexp_full_match(f_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN CAST(try_strptime(f_date, '%Y-%m-%d %H:%M:%S') AS DATE) END,
             CASE WHEN regexp_full_match(f_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(f_date, '%m/%d/%Y') AS DATE) END) AS visit_date,
    list_transform([c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12],
      lambda v: CASE WHEN try_cast(v AS DOUBLE) = floor(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE)::BIGINT END) AS n,
    [c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12] AS raw,
    CASE WHEN try_cast(f_total AS DOUBLE) = floor(try_cast(f_total AS DOUBLE)) THEN try_cast(f_total AS DOUBLE)::BIGINT END AS stored
  FROM kept
), good AS (
  SELECT * FROM parsed
  WHERE visit_date IS NOT NULL
    AND len(list_filter(list_zip(raw, n), lambda z: z[1] IS NOT NULL AND z[2] IS NULL)) = 0
), counted AS (
  SELECT *, list_transform(n, lambda v: coalesce(v, 0)) AS c FROM good
),
att AS (
SELECT site_id, file, sheet, sheet_row::INT AS sheet_row, visit_date, f_day AS day_name,
  list_sum(c)::BIGINT AS total_visitors,
  (stored IS NULL OR stored <> list_sum(c)) AS total_mismatch,
  (list_sum(c) - c[9] - c[10] - c[11] - c[12])::BIGINT AS attendance,
  (c[9] + c[10])::BIGINT AS education_attendance,
  (c[11] + c[12])::BIGINT AS special_event_attendance,
  happenings
FROM counted
),
cleaned AS (
  SELECT station_id, site_id, observation_time_utc,
         timezone('America/Los_Angeles', observation_time_utc) AS local_time,
         CAST(timezone('America/Los_Angeles', observation_time_utc) AS DATE) AS local_date,
         CASE WHEN humidity_qc = 'Q' AND (humidity < 10 OR humidity = 100) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN temperature_c < -10 THEN NULL ELSE temperature_c END AS temperature_c,
         rain_mm_per_hour, wind_speed_kph
  FROM weather_obs WHERE observation_time_utc IS NOT NULL
)
, wlong AS (
  SELECT site_id, local_date, epoch_us(local_time) - epoch_us(local_date::TIMESTAMP) AS us, measure, value
  FROM (SELECT site_id, local_date, local_time, humidity, temperature_c, rain_mm_per_hour, wind_speed_kph FROM cleaned)
  UNPIVOT INCLUDE NULLS (value FOR measure IN (humidity, temperature_c, rain_mm_per_hour, wind_speed_kph))
), agg AS (
  SELECT site_id, local_date, measure,
    avg(value) FILTER (WHERE us BETWEEN 8 * 3600e6 AND 11 * 3600e6) AS morning_mean,
    avg(value) FILTER (WHERE us BETWEEN 9 * 3600e6 AND 17 * 3600e6) AS open_mean,
    max(value) FILTER (WHERE us BETWEEN 9 * 3600e6 AND 17 * 3600e6) AS open_max,
    avg(value) FILTER (WHERE us BETWEEN 18 * 3600e6 AND 23 * 3600e6) AS evening
  FROM wlong GROUP BY ALL
), spine AS (
  SELECT site_id, unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
  FROM cleaned GROUP BY site_id
), m AS (SELECT unnest(['humidity', 'temperature_c', 'rain_mm_per_hour', 'wind_speed_kph']) AS measure),
raw AS (
  SELECT s.site_id, s.local_date, m.measure, date_diff('day', DATE '1970-01-01', s.local_date) AS pos,
         a.morning_mean AS v1, a.open_mean AS v2, a.open_max AS v3, e.evening AS v4
  FROM spine s CROSS JOIN m
  LEFT JOIN agg a ON a.site_id = s.site_id AND a.local_date = s.local_date AND a.measure = m.measure
  LEFT JOIN agg e ON e.site_id = s.site_id AND e.local_date = s.local_date - 1 AND e.measure = m.measure
), marks AS (
  SELECT *,
    last_value(v1 IGNORE NULLS) OVER b AS pv1, last_value(CASE WHEN v1 IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS pp1,
    first_value(v1 IGNORE NULLS) OVER f AS nv1, first_value(CASE WHEN v1 IS NOT NULL THEN pos END IGNORE NULLS) OVER f AS np1,
    last_value(v2 IGNORE NULLS) OVER b AS pv2, last_value(CASE WHEN v2 IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS pp2,
    first_value(v2 IGNORE NULLS) OVER f AS nv2, first_value(CASE WHEN v2 IS NOT NULL THEN pos END IGNORE NULLS) OVER f AS np2,
    last_value(v3 IGNORE NULLS) OVER b AS pv3, last_value(CASE WHEN v3 IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS pp3,
    first_value(v3 IGNORE NULLS) OVER f AS nv3, first_value(CASE WHEN v3 IS NOT NULL THEN pos END IGNORE NULLS) OVER f AS np3,
    last_value(v4 IGNORE NULLS) OVER b AS pv4, last_value(CASE WHEN v4 IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS pp4,
    first_value(v4 IGNORE NULLS) OVER f AS nv4, first_value(CASE WHEN v4 IS NOT NULL THEN pos END IGNORE NULLS) OVER f AS np4
  FROM raw
  WINDOW b AS (PARTITION BY site_id, measure ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         f AS (PARTITION BY site_id, measure ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
wdaily AS (
SELECT site_id, local_date, measure,
  CASE WHEN v1 IS NOT NULL THEN v1
       WHEN pp1 IS NOT NULL AND np1 IS NOT NULL AND (pos - pp1 <= 5 OR np1 - pos <= 5) THEN pv1 + (nv1 - pv1) * (pos - pp1) / (np1 - pp1)
       WHEN pp1 IS NULL AND np1 - pos <= 5 THEN nv1 WHEN np1 IS NULL AND pos - pp1 <= 5 THEN pv1 END AS morning_mean,
  CASE WHEN v2 IS NOT NULL THEN v2
       WHEN pp2 IS NOT NULL AND np2 IS NOT NULL AND (pos - pp2 <= 5 OR np2 - pos <= 5) THEN pv2 + (nv2 - pv2) * (pos - pp2) / (np2 - pp2)
       WHEN pp2 IS NULL AND np2 - pos <= 5 THEN nv2 WHEN np2 IS NULL AND pos - pp2 <= 5 THEN pv2 END AS open_mean,
  CASE WHEN v3 IS NOT NULL THEN v3
       WHEN pp3 IS NOT NULL AND np3 IS NOT NULL AND (pos - pp3 <= 5 OR np3 - pos <= 5) THEN pv3 + (nv3 - pv3) * (pos - pp3) / (np3 - pp3)
       WHEN pp3 IS NULL AND np3 - pos <= 5 THEN nv3 WHEN np3 IS NULL AND pos - pp3 <= 5 THEN pv3 END AS open_max,
  CASE WHEN v4 IS NOT NULL THEN v4
       WHEN pp4 IS NOT NULL AND np4 IS NOT NULL AND (pos - pp4 <= 5 OR np4 - pos <= 5) THEN pv4 + (nv4 - pv4) * (pos - pp4) / (np4 - pp4)
       WHEN pp4 IS NULL AND np4 - pos <= 5 THEN nv4 WHEN np4 IS NULL AND pos - pp4 <= 5 THEN pv4 END AS prior_evening_mean
FROM marks
),
wwide AS (
  SELECT site_id, local_date,
    max(morning_mean) FILTER (WHERE measure = 'humidity') AS humidity_morning_mean,
    max(open_mean) FILTER (WHERE measure = 'humidity') AS humidity_open_mean,
    max(open_max) FILTER (WHERE measure = 'humidity') AS humidity_open_max,
    max(prior_evening_mean) FILTER (WHERE measure = 'humidity') AS humidity_prior_evening_mean,
    max(morning_mean) FILTER (WHERE measure = 'temperature_c') AS temperature_c_morning_mean,
    max(open_mean) FILTER (WHERE measure = 'temperature_c') AS temperature_c_open_mean,
    max(open_max) FILTER (WHERE measure = 'temperature_c') AS temperature_c_open_max,
    max(prior_evening_mean) FILTER (WHERE measure = 'temperature_c') AS temperature_c_prior_evening_mean,
    max(morning_mean) FILTER (WHERE measure = 'rain_mm_per_hour') AS rain_mm_per_hour_morning_mean,
    max(open_mean) FILTER (WHERE measure = 'rain_mm_per_hour') AS rain_mm_per_hour_open_mean,
    max(open_max) FILTER (WHERE measure = 'rain_mm_per_hour') AS rain_mm_per_hour_open_max,
    max(prior_evening_mean) FILTER (WHERE measure = 'rain_mm_per_hour') AS rain_mm_per_hour_prior_evening_mean,
    max(morning_mean) FILTER (WHERE measure = 'wind_speed_kph') AS wind_speed_kph_morning_mean,
    max(open_mean) FILTER (WHERE measure = 'wind_speed_kph') AS wind_speed_kph_open_mean,
    max(open_max) FILTER (WHERE measure = 'wind_speed_kph') AS wind_speed_kph_open_max,
    max(prior_evening_mean) FILTER (WHERE measure = 'wind_speed_kph') AS wind_speed_kph_prior_evening_mean
  FROM wdaily GROUP BY site_id, local_date
), days AS (
  SELECT a.*, w.* EXCLUDE (site_id, local_date) FROM att a JOIN wwide w ON a.site_id = w.site_id AND a.visit_date = w.local_date
),
long AS (
  SELECT site_id, file, sheet, sheet_row, visit_date, measure, value FROM (
    SELECT site_id, file, sheet, sheet_row, visit_date, attendance::DOUBLE AS attendance, education_attendance::DOUBLE AS education_attendance, special_event_attendance::DOUBLE AS special_event_attendance, humidity_morning_mean::DOUBLE AS humidity_morning_mean, humidity_open_mean::DOUBLE AS humidity_open_mean, humidity_open_max::DOUBLE AS humidity_open_max, humidity_prior_evening_mean::DOUBLE AS humidity_prior_evening_mean, temperature_c_morning_mean::DOUBLE AS temperature_c_morning_mean, temperature_c_open_mean::DOUBLE AS temperature_c_open_mean, temperature_c_open_max::DOUBLE AS temperature_c_open_max, temperature_c_prior_evening_mean::DOUBLE AS temperature_c_prior_evening_mean, rain_mm_per_hour_morning_mean::DOUBLE AS rain_mm_per_hour_morning_mean, rain_mm_per_hour_open_mean::DOUBLE AS rain_mm_per_hour_open_mean, rain_mm_per_hour_open_max::DOUBLE AS rain_mm_per_hour_open_max, rain_mm_per_hour_prior_evening_mean::DOUBLE AS rain_mm_per_hour_prior_evening_mean, wind_speed_kph_morning_mean::DOUBLE AS wind_speed_kph_morning_mean, wind_speed_kph_open_mean::DOUBLE AS wind_speed_kph_open_mean, wind_speed_kph_open_max::DOUBLE AS wind_speed_kph_open_max, wind_speed_kph_prior_evening_mean::DOUBLE AS wind_speed_kph_prior_evening_mean FROM days
  ) UNPIVOT INCLUDE NULLS (value FOR measure IN (attendance, education_attendance, special_event_attendance, humidity_morning_mean, humidity_open_mean, humidity_open_max, humidity_prior_evening_mean, temperature_c_morning_mean, temperature_c_open_mean, temperature_c_open_max, temperature_c_prior_evening_mean, rain_mm_per_hour_morning_mean, rain_mm_per_hour_open_mean, rain_mm_per_hour_open_max, rain_mm_per_hour_prior_evening_mean, wind_speed_kph_morning_mean, wind_speed_kph_open_mean, wind_speed_kph_open_max, wind_speed_kph_prior_evening_mean))
),
years AS (
  SELECT unnest(generate_series(min(year(visit_date)), max(year(visit_date)) + 1))::INT AS y FROM att
), fixed AS (
  SELECT make_date(y, 1, 1) AS d FROM years UNION ALL SELECT make_date(y, 6, 19) FROM years WHERE y >= 2021
  UNION ALL SELECT make_date(y, 7, 4) FROM years UNION ALL SELECT make_date(y, 11, 11) FROM years
  UNION ALL SELECT make_date(y, 12, 25) FROM years
), firsts AS (
  SELECT make_date(y, 1, 1) AS m1, 1 AS dow, 3 AS n FROM years
  UNION ALL SELECT make_date(y, 2, 1), 1, 3 FROM years
  UNION ALL SELECT make_date(y, 9, 1), 1, 1 FROM years
  UNION ALL SELECT make_date(y, 10, 1), 1, 2 FROM years
  UNION ALL SELECT make_date(y, 11, 1), 4, 4 FROM years
), holidays AS (
  SELECT DISTINCT CASE WHEN isodow(d) = 6 THEN d - 1 WHEN isodow(d) = 7 THEN d + 1 ELSE d END AS holiday_date FROM fixed
  UNION SELECT m1 + (((dow - isodow(m1) + 7) % 7) + 7 * (n - 1))::INT FROM firsts
  UNION SELECT make_date(y, 5, 31) - ((isodow(make_date(y, 5, 31)) - 1 + 7) % 7)::INT FROM years
), flags AS (
  SELECT visit_date, (isodow(visit_date) - 1)::INT AS weekday, (isodow(visit_date) >= 6)::INT AS weekend,
         (visit_date IN (SELECT holiday_date FROM holidays))::INT AS holiday,
         (month(visit_date) IN (7, 8))::INT AS summer_break,
         greatest((isodow(visit_date) >= 6)::INT, (visit_date IN (SELECT holiday_date FROM holidays))::INT,
                  (month(visit_date) IN (7, 8))::INT, (month(visit_date) = 12 AND day(visit_date) >= 23)::INT) AS schools_out
  FROM (SELECT DISTINCT visit_date FROM att)
),
typed AS (
  SELECT l.*, greatest(f.weekend, f.holiday)::INT AS rest_day FROM long l JOIN flags f USING (visit_date)
), w AS (
  SELECT *,
    count(*) OVER r2 AS n2, count(value) OVER r2 AS v2, avg(value) OVER r2 AS m2,
    count(*) OVER r5 AS n5, count(value) OVER r5 AS v5, avg(value) OVER r5 AS m5
  FROM typed
  WINDOW r2 AS (PARTITION BY site_id, measure, rest_day ORDER BY visit_date, file, sheet, sheet_row ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING),
         r5 AS (PARTITION BY site_id, measure, rest_day ORDER BY visit_date, file, sheet, sheet_row ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT site_id, file, sheet, sheet_row, visit_date, measure, rest_day,
  CASE WHEN rest_day = 1 THEN CASE WHEN n2 = 2 AND v2 = 2 THEN m2 END
       ELSE CASE WHEN n5 = 5 AND v5 = 5 THEN m5 END END AS prior_type_mean
FROM w
