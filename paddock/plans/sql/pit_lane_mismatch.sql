-- Race stops whose pit and lane durations are not both present and equal.
WITH p AS (SELECT DISTINCT * FROM pit)
SELECT p.session_key, p.driver_number, p.lap_number, CAST(p.date AS TIMESTAMPTZ) AS date,
       s.year, trim(d.team_name) AS team_name, p.pit_duration, p.lane_duration
FROM p JOIN sessions s USING (session_key)
JOIN (SELECT DISTINCT session_key, driver_number, lap_start, compound FROM stints) st
  ON st.session_key = p.session_key AND st.driver_number = p.driver_number
 AND st.lap_start = p.lap_number + 1
LEFT JOIN (SELECT DISTINCT session_key, driver_number, team_name FROM drivers) d
  ON d.session_key = p.session_key AND d.driver_number = p.driver_number
WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025)
  AND p.pit_duration IS NOT NULL AND NOT isnan(p.pit_duration) AND st.compound IS NOT NULL
  AND NOT coalesce(p.pit_duration = p.lane_duration AND NOT isnan(p.lane_duration), false)
