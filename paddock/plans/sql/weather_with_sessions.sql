-- Raw readings labelled with their session, ordered by time.
SELECT w.session_key, s.meeting_key, CAST(w.date AS TIMESTAMPTZ) AS date,
  CASE WHEN isnan(air_temperature) THEN NULL ELSE air_temperature END AS air_temperature,
  CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
  CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
  CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rainfall,
  CASE WHEN isnan(track_temperature) THEN NULL ELSE track_temperature END AS track_temperature,
  CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
  CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
  s.session_name, s.session_type, s.year, s.location, s.circuit_short_name
FROM (SELECT DISTINCT * FROM weather) w JOIN sessions s USING (session_key)
ORDER BY date
