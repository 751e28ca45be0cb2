-- Quartiles, whiskers and outlier counts per site and measure.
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
  SELECT site_id, measure, value FROM (SELECT site_id, humidity, temperature_c, rain_mm_per_hour, wind_speed_kph FROM cleaned)
  UNPIVOT (value FOR measure IN (humidity, temperature_c, rain_mm_per_hour, wind_speed_kph))
  WHERE value IS NOT NULL AND NOT isnan(value)
), q AS (
  SELECT site_id, measure, count(*) AS n_values, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL
)
SELECT q.site_id, q.measure, q.n_values, q.q1, q.median, q.q3,
  min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN long l USING (site_id, measure) GROUP BY q.site_id, q.measure, q.n_values, q.q1, q.median, q.q3
