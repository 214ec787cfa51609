-- Race wind readings as radians and speed, any year.
SELECT w.session_key, CAST(w.date AS TIMESTAMPTZ) AS date,
       radians(CASE WHEN isnan(w.wind_direction) THEN NULL ELSE w.wind_direction END) AS wind_direction_rad,
       CASE WHEN isnan(w.wind_speed) THEN NULL ELSE w.wind_speed END AS wind_speed
FROM (SELECT DISTINCT * FROM weather) w JOIN sessions s USING (session_key)
WHERE s.session_name = 'Race'
