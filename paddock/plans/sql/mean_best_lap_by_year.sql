-- Yearly mean of the rounded best race laps.
WITH c AS (
  SELECT * FROM (SELECT DISTINCT * FROM laps)
  WHERE lap_duration IS NOT NULL AND NOT isnan(lap_duration)
    AND duration_sector_1 IS NOT NULL AND NOT isnan(duration_sector_1)
    AND duration_sector_2 IS NOT NULL AND NOT isnan(duration_sector_2)
    AND duration_sector_3 IS NOT NULL AND NOT isnan(duration_sector_3)
    AND i1_speed IS NOT NULL AND NOT isnan(i1_speed)
    AND st_speed IS NOT NULL AND NOT isnan(st_speed) AND is_pit_out_lap = false
), d AS (
  SELECT DISTINCT session_key, driver_number, full_name, trim(team_name) AS team_name FROM drivers
), best AS (
  SELECT s.year, d.full_name, d.team_name,
         round(CAST(min(c.lap_duration) AS DECIMAL(18,3)), 3) AS fastest_lap
  FROM c JOIN sessions s USING (session_key)
  JOIN d ON d.session_key = c.session_key AND d.driver_number = c.driver_number
  WHERE s.session_name = 'Race' GROUP BY ALL
)
SELECT year, CAST(avg(fastest_lap) AS DOUBLE) AS mean_fastest_lap, count(*) AS drivers
FROM best GROUP BY year
