-- Local days with fewer than 100 present values per measure on average.
WITH cleaned AS (
  SELECT station_id, site_id, observation_time_utc,
         timezone('America/Los_Angeles', observation_time_utc) AS local_time,
         CAST(timezone('America/Los_Angeles', observation_time_utc) AS DATE) AS local_date,
         CASE WHEN humidity_qc = 'Q' AND (humidity < 10 OR humidity = 100) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN temperature_c < -10 THEN NULL ELSE temperature_c END AS temperature_c,
         rain_mm_per_hour, wind_speed_kph
  FROM weather_obs WHERE observation_time_utc IS NOT NULL
)
, spine AS (
  SELECT site_id, unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
  FROM cleaned GROUP BY site_id
), c AS (
  SELECT site_id, local_date, (count(humidity) + count(temperature_c) + count(rain_mm_per_hour) + count(wind_speed_kph)) / 4.0 AS mp
  FROM cleaned GROUP BY ALL
)
SELECT s.site_id, s.local_date, coalesce(c.mp, 0)::DOUBLE AS mean_present
FROM spine s LEFT JOIN c USING (site_id, local_date) WHERE coalesce(c.mp, 0) < 100
