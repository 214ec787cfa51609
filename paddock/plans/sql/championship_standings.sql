-- Points per year and car from the final race positions.
WITH kept AS (
  SELECT session_key, session_name, year FROM sessions
  WHERE session_name IN ('Qualifying', 'Race') AND year <= 2025
), p AS (
  SELECT session_key, driver_number, position, TRY_CAST(date AS TIMESTAMPTZ) AS ts
  FROM (SELECT DISTINCT * FROM positions)
), fin AS (
  SELECT session_key, driver_number,
         arg_max_null(position, (ts, position IS NULL, position)) AS position
  FROM p WHERE ts IS NOT NULL GROUP BY ALL
), lw AS (
  SELECT l.session_key, l.driver_number, l.lap_number, f.position, k.year
  FROM (SELECT DISTINCT * FROM laps) l
  JOIN kept k USING (session_key)
  LEFT JOIN fin f USING (session_key, driver_number)
  WHERE k.session_name = 'Race'
), last_pos AS (
  SELECT year, session_key, driver_number,
         arg_max(position, lap_number) FILTER (WHERE position IS NOT NULL) AS position
  FROM lw GROUP BY ALL
)
SELECT year, driver_number,
       CAST(sum(CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15
                WHEN 4 THEN 12 WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6
                WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END) AS BIGINT)
         AS points
FROM last_pos GROUP BY year, driver_number
