-- Hourly mean, max and count per station and measure over each station's full hour range.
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
  SELECT station_id, date_trunc('hour', observation_time_utc) AS hour_start, measure, value
  FROM (SELECT station_id, observation_time_utc, humidity, temperature_c, rain_mm_per_hour, wind_speed_kph FROM cleaned)
  UNPIVOT INCLUDE NULLS (value FOR measure IN (humidity, temperature_c, rain_mm_per_hour, wind_speed_kph))
), agg AS (
  SELECT station_id, hour_start, measure, avg(value) AS mean_value, max(value) AS max_value, count(value) AS n_values
  FROM long GROUP BY ALL
), spine AS (
  SELECT station_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM long GROUP BY station_id
), m AS (SELECT unnest(['humidity', 'temperature_c', 'rain_mm_per_hour', 'wind_speed_kph']) AS measure)
SELECT s.station_id, s.hour_start, m.measure, a.mean_value, a.max_value, coalesce(a.n_values, 0)::BIGINT AS n_values
FROM spine s CROSS JOIN m LEFT JOIN agg a ON a.station_id = s.station_id AND a.hour_start = s.hour_start AND a.measure = m.measure
