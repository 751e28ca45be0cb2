-- Cleaned readings with Pacific local time.
WITH cleaned AS (
  SELECT station_id, site_id, observation_time_utc,
         timezone('America/Los_Angeles', observation_time_utc) AS local_time,
         CAST(timezone('America/Los_Angeles', observation_time_utc) AS DATE) AS local_date,
         CASE WHEN humidity_qc = 'Q' AND (humidity < 10 OR humidity = 100) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN temperature_c < -10 THEN NULL ELSE temperature_c END AS temperature_c,
         rain_mm_per_hour, wind_speed_kph
  FROM weather_obs WHERE observation_time_utc IS NOT NULL
)
SELECT * FROM cleaned
