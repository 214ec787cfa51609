-- Share of readings with rain per year and session name.
SELECT s.year, s.session_name,
       avg(CASE WHEN isnan(w.rainfall) THEN NULL ELSE w.rainfall END) AS mean_rainfall
FROM (SELECT DISTINCT * FROM weather) w JOIN sessions s USING (session_key)
WHERE s.year IN (2023, 2024, 2025)
GROUP BY s.year, s.session_name
HAVING count(CASE WHEN isnan(w.rainfall) THEN NULL ELSE w.rainfall END) > 0
