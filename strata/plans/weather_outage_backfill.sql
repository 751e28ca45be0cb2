-- Readings plus copies from ten days earlier for each outage longer than an hour.
WITH cleaned AS (
  SELECT station_id, site_id, observation_time_utc,
         timezone('America/Los_Angeles', observation_time_utc) AS local_time,
         CAST(timezone('America/Los_Angeles', observation_time_utc) AS DATE) AS local_date,
         CASE WHEN humidity_qc = 'Q' AND (humidity < 10 OR humidity = 100) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN temperature_c < -10 THEN NULL ELSE temperature_c END AS temperature_c,
         rain_mm_per_hour, wind_speed_kph
  FROM weather_obs WHERE observation_time_utc IS NOT NULL
)
, base AS (SELECT station_id, site_id, observation_time_utc, humidity, temperature_c, rain_mm_per_hour, wind_speed_kph FROM cleaned),
pts AS (SELECT DISTINCT station_id, observation_time_utc AS t FROM base),
nx AS (SELECT station_id, t, lead(t) OVER (PARTITION BY station_id ORDER BY t) AS n FROM pts),
outages AS (SELECT station_id, t AS s, n AS e FROM nx WHERE n IS NOT NULL AND epoch_us(n) - epoch_us(t) > 3600000000)
SELECT *, false AS backfilled FROM base
UNION ALL
SELECT b.station_id, b.site_id, b.observation_time_utc + INTERVAL 10 DAY, b.humidity, b.temperature_c,
       b.rain_mm_per_hour, b.wind_speed_kph, true
FROM base b JOIN outages o ON b.station_id = o.station_id
 AND b.observation_time_utc > o.s - INTERVAL 10 DAY AND b.observation_time_utc < o.e - INTERVAL 10 DAY
