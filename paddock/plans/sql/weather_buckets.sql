-- Five-minute exact means per session of 2023-2025, tenths, halves to even.
WITH w AS (
  SELECT DISTINCT * FROM weather
), r AS (
  SELECT w.session_key,
         to_timestamp(floor(epoch(CAST(w.date AS TIMESTAMPTZ)) / 300) * 300) AS date,
         CASE WHEN isnan(air_temperature) THEN NULL ELSE air_temperature END AS air_temperature,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
         CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rainfall,
         CASE WHEN isnan(track_temperature) THEN NULL ELSE track_temperature END AS track_temperature,
         CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed
  FROM w JOIN sessions s USING (session_key)
  WHERE s.year IN (2023, 2024, 2025)
), b AS (
  SELECT date,
    CAST(round_even(CAST(avg(air_temperature) AS DECIMAL(38,10)), 1) AS DOUBLE) AS air_temperature,
    CAST(round_even(CAST(avg(humidity) AS DECIMAL(38,10)), 1) AS DOUBLE) AS humidity,
    CAST(round_even(CAST(avg(pressure) AS DECIMAL(38,10)), 1) AS DOUBLE) AS pressure,
    CAST(round_even(CAST(avg(rainfall) AS DECIMAL(38,10)), 1) AS DOUBLE) AS rainfall,
    CAST(round_even(CAST(avg(track_temperature) AS DECIMAL(38,10)), 1) AS DOUBLE) AS track_temperature,
    CAST(round_even(CAST(avg(wind_direction) AS DECIMAL(38,10)), 1) AS DOUBLE) AS wind_direction,
    CAST(round_even(CAST(avg(wind_speed) AS DECIMAL(38,10)), 1) AS DOUBLE) AS wind_speed,
    session_key
  FROM r WHERE date IS NOT NULL
  GROUP BY session_key, date
)
SELECT * FROM b
WHERE air_temperature IS NOT NULL AND humidity IS NOT NULL
  AND pressure IS NOT NULL AND rainfall IS NOT NULL
  AND track_temperature IS NOT NULL AND wind_direction IS NOT NULL
  AND wind_speed IS NOT NULL
