-- Intervals of more than 360 seconds between consecutive distinct readings of a station.
WITH pts AS (SELECT DISTINCT station_id, observation_time_utc AS t FROM weather_obs WHERE observation_time_utc IS NOT NULL),
nx AS (SELECT station_id, t, lead(t) OVER (PARTITION BY station_id ORDER BY t) AS n FROM pts)
SELECT station_id, t AS gap_start, n AS gap_end, (epoch_us(n) - epoch_us(t)) / 1e6 AS gap_seconds
FROM nx WHERE n IS NOT NULL AND (epoch_us(n) - epoch_us(t)) / 1e6 > 360
