-- Qualifying duels between team-mates per year.
WITH clean AS (
  SELECT DISTINCT session_key, driver_number, lap_number, lap_duration FROM laps
  WHERE NOT isnan(lap_duration) AND NOT isnan(duration_sector_1)
    AND NOT isnan(duration_sector_2) AND NOT isnan(duration_sector_3)
    AND NOT isnan(i1_speed) AND NOT isnan(st_speed) AND NOT is_pit_out_lap
), best AS (
  SELECT s.year, c.session_key, c.driver_number, d.team_name,
    min(c.lap_duration) AS lap
  FROM clean c JOIN sessions s USING (session_key)
  JOIN (SELECT DISTINCT session_key, driver_number, trim(team_name) AS team_name
        FROM drivers) d USING (session_key, driver_number)
  WHERE s.session_name = 'Qualifying' AND s.year BETWEEN 2023 AND 2025
  GROUP BY ALL
)
SELECT a.year, a.team_name, a.driver_number AS driver_a,
  b.driver_number AS driver_b, count(*) AS duels,
  count(*) FILTER (a.lap < b.lap) AS a_faster,
  count(*) FILTER (a.lap > b.lap) AS b_faster,
  CAST(round(CAST(median(a.lap - b.lap) AS DECIMAL(28,9)), 4) AS DOUBLE) AS median_gap
FROM best a JOIN best b ON a.session_key = b.session_key
  AND a.team_name = b.team_name AND a.driver_number < b.driver_number
GROUP BY a.year, a.team_name, a.driver_number, b.driver_number
