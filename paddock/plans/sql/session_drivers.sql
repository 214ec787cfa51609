-- Entrants of qualifying and race sessions up to 2025.
SELECT d.*, s.session_name, s.year,
       CAST(d.driver_number AS VARCHAR) || '_' || CAST(d.session_key AS VARCHAR)
         AS driver_session_key
FROM (SELECT DISTINCT * FROM drivers) d
JOIN sessions s USING (session_key)
WHERE s.session_name IN ('Qualifying', 'Race') AND s.year <= 2025
