-- Race stints of 2023-2025 with length and the driver's attributes.
WITH d AS (
  SELECT DISTINCT session_key, driver_number, name_acronym, full_name,
         trim(team_name) AS team_name
  FROM drivers
)
SELECT st.*, s.year, st.lap_end - st.lap_start + 1 AS stint_length,
       d.name_acronym, d.full_name, d.team_name
FROM (SELECT DISTINCT * FROM stints) st
JOIN sessions s USING (session_key)
LEFT JOIN d USING (session_key, driver_number)
WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025)
