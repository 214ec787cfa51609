-- The feed's standings after each year's last race.
WITH last AS (
  SELECT year, max(session_key) AS session_key FROM sessions
  WHERE session_name = 'Race' AND year IS NOT NULL GROUP BY year
)
SELECT l.year, c.session_key, c.driver_number, c.points_current AS points,
       c.position_current AS position
FROM (SELECT DISTINCT * FROM championship_drivers) c
JOIN last l USING (session_key)
