-- Mean race track temperature per year from the raw readings.
SELECT s.year, avg(CASE WHEN isnan(w.track_temperature) THEN NULL ELSE w.track_temperature END)
         AS mean_track_temperature,
       count(CASE WHEN isnan(w.track_temperature) THEN NULL ELSE w.track_temperature END) AS readings
FROM (SELECT DISTINCT * FROM weather) w JOIN sessions s USING (session_key)
WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025)
GROUP BY s.year
HAVING count(CASE WHEN isnan(w.track_temperature) THEN NULL ELSE w.track_temperature END) > 0
