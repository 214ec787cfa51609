-- Sessions of 2023-2025 with their running order in the race weekend.
SELECT *,
       CAST(CASE session_name
            WHEN 'Practice 1' THEN 1 WHEN 'Practice 2' THEN 2
            WHEN 'Practice 3' THEN 3 WHEN 'Sprint Shootout' THEN 4
            WHEN 'Sprint Qualifying' THEN 5 WHEN 'Sprint' THEN 6
            WHEN 'Qualifying' THEN 7 WHEN 'Race' THEN 8 ELSE 99 END AS BIGINT)
         AS session_order
FROM sessions
WHERE year IN (2023, 2024, 2025)
