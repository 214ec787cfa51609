-- Race wins and podiums per car number in 2025.
SELECT driver_number,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS BIGINT) AS podiums
FROM (SELECT DISTINCT * FROM session_result) r
JOIN sessions s USING (session_key)
WHERE s.session_name = 'Race' AND s.year = 2025
GROUP BY driver_number
HAVING count(*) FILTER (WHERE position BETWEEN 1 AND 3) > 0
