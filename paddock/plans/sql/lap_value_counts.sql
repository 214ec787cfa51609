-- Laps per car number, session and pit-out flag over the distinct raw laps.
WITH l AS (SELECT DISTINCT * FROM laps)
SELECT 'raw' AS stage, 'driver_number' AS dimension, CAST(driver_number AS VARCHAR) AS value, count(*) AS laps
FROM l WHERE driver_number IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'raw', 'session_key', CAST(session_key AS VARCHAR), count(*)
FROM l WHERE session_key IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'raw', 'is_pit_out_lap', CASE WHEN is_pit_out_lap THEN 'true' ELSE 'false' END, count(*)
FROM l WHERE is_pit_out_lap IS NOT NULL GROUP BY 3
