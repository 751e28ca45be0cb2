-- Daily weather per site: morning, opening-hours and previous-evening statistics, interpolated over short gaps.
WITH cleaned AS (
  SELECT station_id, site_id, observation_time_utc,
         timezone('America/Los_Angeles', observation_time_utc) AS local_time,
         CAST(timezone('America/Los_Angeles', observation_time_utc) AS DATE) AS local_date,
         CASE WHEN humidity_qc = 'Q' AND (humidity < 10 OR humidity = 100) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN temperature_c < -10 THEN NULL ELSE temperature_c END AS temperature_c,
         rain_mm_per_hour, wind_speed_kph
  FROM weather_obs WHERE observation_time_utc IS NOT NULL
)
, long AS (
  SELECT site_id, local_date, epoch_us(local_time) - epoch_us(local_date::TIMESTAMP) AS us, measure, value
  FROM (SELECT site_id, local_date, local_time, humidity, temperature_c, rain_mm_per_hour, wind_speed_kph FROM cleaned)
  UNPIVOT INCLUDE NULLS (value FOR measure IN (humidity, temperature_c, rain_mm_per_hour, wind_speed_kph))
), agg AS (
  SELECT site_id, local_date, measure,
    avg(value) FILTER (WHERE us BETWEEN 8 * 3600e6 AND 11 * 3600e6) AS morning_mean,
    avg(value) FILTER (WHERE us BETWEEN 9 * 3600e6 AND 17 * 3600e6) AS open_mean,
    max(value) FILTER (WHERE us BETWEEN 9 * 3600e6 AND 17 * 3600e6) AS open_max,
    avg(value) FILTER (WHERE us BETWEEN 18 * 3600e6 AND 23 * 3600e6) AS evening
  FROM long GROUP BY ALL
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
)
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
