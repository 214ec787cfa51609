-- Race stops with the stint fitted after the stop and driver attributes.
WITH d AS (
  SELECT DISTINCT session_key, driver_number, name_acronym, full_name,
         trim(team_name) AS team_name
  FROM drivers
), st AS (
  SELECT DISTINCT session_key, driver_number, lap_start, compound, stint_number
  FROM stints
), p AS (
  SELECT DISTINCT * FROM pit
)
SELECT p.meeting_key, p.session_key, p.driver_number, p.lap_number,
       CAST(p.date AS TIMESTAMPTZ) AS date, p.pit_duration, p.lane_duration,
       s.year, p.lap_number + 1 AS stint_lap_start, st.lap_start, st.compound,
       st.stint_number, d.name_acronym, d.full_name, d.team_name
FROM p
JOIN sessions s USING (session_key)
LEFT JOIN st ON st.session_key = p.session_key
            AND st.driver_number = p.driver_number
            AND st.lap_start = p.lap_number + 1
LEFT JOIN d ON d.session_key = p.session_key AND d.driver_number = p.driver_number
WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025)
  AND p.pit_duration IS NOT NULL AND NOT isnan(p.pit_duration)
  AND st.compound IS NOT NULL
