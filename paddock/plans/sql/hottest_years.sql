-- Years by mean of the rounded five-minute air temperatures.
WITH r AS (
  SELECT w.session_key,
         to_timestamp(floor(epoch(CAST(w.date AS TIMESTAMPTZ)) / 300) * 300) AS b,
         CASE WHEN isnan(air_temperature) THEN NULL ELSE air_temperature END AS air,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS hum,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pre,
         CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rain,
         CASE WHEN isnan(track_temperature) THEN NULL ELSE track_temperature END AS trk,
         CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wd,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS ws
  FROM (SELECT DISTINCT * FROM weather) w JOIN sessions s USING (session_key)
  WHERE s.year IN (2023, 2024, 2025)
), bk AS (
  SELECT session_key, round_even(CAST(avg(air) AS DECIMAL(38,10)), 1) AS air
  FROM r GROUP BY session_key, b
  HAVING avg(air) IS NOT NULL AND avg(hum) IS NOT NULL AND avg(pre) IS NOT NULL
     AND avg(rain) IS NOT NULL AND avg(trk) IS NOT NULL AND avg(wd) IS NOT NULL
     AND avg(ws) IS NOT NULL
), y AS (
  SELECT s.year, CAST(avg(bk.air) AS DOUBLE) AS mean_air_temperature
  FROM bk JOIN sessions s USING (session_key) GROUP BY s.year
)
SELECT year, mean_air_temperature,
       rank() OVER (ORDER BY mean_air_temperature DESC) AS rank,
       rank() OVER (ORDER BY mean_air_temperature DESC) = 1 AS is_hottest
FROM y
