-- Per station and absolute hour over distinct readings: count, masked means and strongest wind.
WITH d AS (SELECT DISTINCT * FROM weather_obs WHERE observation_time_utc IS NOT NULL)
SELECT station_id, date_trunc('hour', observation_time_utc) AS hour_start, count(*) AS n_readings,
       avg(CASE WHEN temperature_c < -10 THEN NULL ELSE temperature_c END) AS mean_temperature_c,
       avg(CASE WHEN humidity_qc = 'Q' AND (humidity < 10 OR humidity = 100) THEN NULL ELSE humidity END) AS mean_humidity,
       max(wind_speed_kph) AS max_wind_speed_kph
FROM d GROUP BY ALL
