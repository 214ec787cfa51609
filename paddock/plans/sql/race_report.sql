-- One line per classified car and race.
WITH clean AS (
  SELECT DISTINCT session_key, driver_number, lap_number, lap_duration FROM laps
  WHERE NOT isnan(lap_duration) AND NOT isnan(duration_sector_1)
    AND NOT isnan(duration_sector_2) AND NOT isnan(duration_sector_3)
    AND NOT isnan(i1_speed) AND NOT isnan(st_speed) AND NOT is_pit_out_lap
), pace AS (
  SELECT session_key, driver_number, count(*) AS clean_laps,
    min(lap_duration) AS best_lap, median(lap_duration) AS median_lap
  FROM clean GROUP BY ALL
), start AS (
  SELECT session_key, driver_number, position AS grid FROM positions
  WHERE position IS NOT NULL AND TRY_CAST(date AS TIMESTAMPTZ) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number
    ORDER BY TRY_CAST(date AS TIMESTAMPTZ), position) = 1
), stops AS (
  SELECT session_key, driver_number, count(*) AS stops,
    sum(CASE WHEN NOT isnan(pit_duration) THEN pit_duration ELSE 0 END) AS pit_time
  FROM (SELECT DISTINCT * FROM pit) GROUP BY ALL
), tyres AS (
  SELECT session_key, driver_number,
    string_agg(compound, ' → ' ORDER BY stint_number) AS strategy
  FROM (SELECT DISTINCT * FROM stints)
  WHERE lap_start IS NOT NULL AND lap_end IS NOT NULL GROUP BY ALL
)
SELECT s.year, r.session_key, r.driver_number, d.full_name, d.team_name, g.grid,
  r.position AS finish, r.points, coalesce(p.clean_laps, 0) AS clean_laps,
  p.best_lap, p.median_lap, coalesce(o.stops, 0) AS stops,
  coalesce(o.pit_time, 0) AS pit_time, t.strategy
FROM (SELECT DISTINCT * FROM session_result) r JOIN sessions s USING (session_key)
LEFT JOIN (SELECT DISTINCT session_key, driver_number, full_name,
             trim(team_name) AS team_name FROM drivers) d
  USING (session_key, driver_number)
LEFT JOIN start g USING (session_key, driver_number)
LEFT JOIN pace p USING (session_key, driver_number)
LEFT JOIN stops o USING (session_key, driver_number)
LEFT JOIN tyres t USING (session_key, driver_number)
WHERE s.session_name = 'Race' AND s.year BETWEEN 2023 AND 2025
