-- Distinct per-year driver attributes seen in races of 2023-2025.
SELECT DISTINCT s.year, d.driver_number, d.name_acronym, d.full_name,
       trim(d.team_name) AS team_name
FROM drivers d JOIN sessions s USING (session_key)
WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025)
