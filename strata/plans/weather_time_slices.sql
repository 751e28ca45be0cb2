-- Station readings in named stretches of Pacific local time; the later bound is the first instant after the stretch.
WITH slices(slice_no, starts, ends) AS (
  VALUES (1, TIMESTAMP '2017-03-15 12:00:00', TIMESTAMP '2017-03-15 19:21:00'),
         (2, TIMESTAMP '2017-03-15 19:09:00', TIMESTAMP '2017-03-16 02:10:00'),
         (3, TIMESTAMP '2017-03-17 07:00:00', TIMESTAMP '2017-03-17 17:00:00'),
         (4, TIMESTAMP '2017-05-01 11:19:00', TIMESTAMP '2017-05-01 13:27:00'),
         (5, TIMESTAMP '2015-10-10 15:20:00', TIMESTAMP '2015-10-18 13:20:01'),
         (6, TIMESTAMP '2014-04-09 05:46:00', TIMESTAMP '2014-04-10 11:16:00')
), readings AS (
  SELECT *, timezone('America/Los_Angeles', observation_time_utc) AS local_time FROM weather_history_obs
)
SELECT slice_no, station_id, observation_time_utc, local_time, temperature_c, humidity, rain_mm_per_hour, wind_speed_kph
FROM readings JOIN slices ON local_time >= starts AND local_time < ends
