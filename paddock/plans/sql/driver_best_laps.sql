-- Fastest and mean clean race lap per year, driver name and team.
WITH d AS (
  SELECT DISTINCT session_key, driver_number, full_name, trim(team_name) AS team_name
  FROM drivers
)
SELECT s.year, d.full_name, d.team_name,
  CAST(round(CAST(min(c.lap_duration) AS DECIMAL(38,10)), 3) AS DOUBLE) AS fastest_lap,
  CAST(round(CAST(avg(c.lap_duration) AS DECIMAL(38,10)), 3) AS DOUBLE) AS avg_lap
FROM (SELECT * FROM (SELECT DISTINCT * FROM laps) WHERE lap_duration IS NOT NULL AND NOT isnan(lap_duration) AND duration_sector_1 IS NOT NULL AND NOT isnan(duration_sector_1) AND duration_sector_2 IS NOT NULL AND NOT isnan(duration_sector_2) AND duration_sector_3 IS NOT NULL AND NOT isnan(duration_sector_3) AND i1_speed IS NOT NULL AND NOT isnan(i1_speed) AND st_speed IS NOT NULL AND NOT isnan(st_speed) AND is_pit_out_lap = false) c JOIN sessions s USING (session_key)
JOIN d ON d.session_key = c.session_key AND d.driver_number = c.driver_number
WHERE s.session_name = 'Race'
GROUP BY s.year, d.full_name, d.team_name
