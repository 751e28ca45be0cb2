-- Mean of hourly mean humidity per site, month and local hour.
WITH cleaned AS (
  SELECT station_id, site_id, observation_time_utc,
         timezone('America/Los_Angeles', observation_time_utc) AS local_time,
         CAST(timezone('America/Los_Angeles', observation_time_utc) AS DATE) AS local_date,
         CASE WHEN humidity_qc = 'Q' AND (humidity < 10 OR humidity = 100) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN temperature_c < -10 THEN NULL ELSE temperature_c END AS temperature_c,
         rain_mm_per_hour, wind_speed_kph
  FROM weather_obs WHERE observation_time_utc IS NOT NULL
)
, hourly AS (
  SELECT site_id, date_trunc('hour', local_time) AS lh, avg(humidity) AS hm FROM cleaned GROUP BY ALL HAVING avg(humidity) IS NOT NULL
)
SELECT site_id, month(lh)::INT AS month, hour(lh)::INT AS hour, avg(hm) AS mean_humidity, count(*) AS n_hours
FROM hourly GROUP BY ALL
