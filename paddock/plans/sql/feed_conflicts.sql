-- Values of the same car and session on which two feeds disagree.
WITH result AS (
  SELECT DISTINCT session_key, driver_number, number_of_laps, position, points
  FROM session_result
), driven AS (
  SELECT session_key, driver_number, max(lap_number) AS last_lap
  FROM laps GROUP BY ALL
), finish AS (
  SELECT session_key, driver_number, p.position
  FROM positions p JOIN sessions s USING (session_key)
  WHERE s.session_name IN ('Qualifying', 'Race') AND s.year <= 2025
    AND TRY_CAST(p.date AS TIMESTAMPTZ) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number
    ORDER BY TRY_CAST(p.date AS TIMESTAMPTZ) DESC, p.position DESC NULLS FIRST) = 1
), last_stint AS (
  SELECT session_key, driver_number, lap_end FROM stints
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number
    ORDER BY stint_number DESC) = 1
), stop AS (
  SELECT DISTINCT session_key, driver_number, p.lap_number + 1 AS lap
  FROM pit p JOIN sessions s USING (session_key) WHERE s.session_name = 'Race'
), matched AS (
  SELECT p.session_key, p.driver_number, p.lap, t.lap_start
  FROM stop p JOIN stints t USING (session_key, driver_number)
  WHERE t.stint_number > 1 AND NOT EXISTS (
    SELECT 1 FROM stints u WHERE u.session_key = p.session_key
      AND u.driver_number = p.driver_number AND u.lap_start IS NULL)
  QUALIFY row_number() OVER (PARTITION BY p.session_key, p.driver_number, p.lap
    ORDER BY abs(t.lap_start - p.lap), t.lap_start) = 1
), compared AS (
  SELECT 'laps' AS "check", session_key, driver_number,
    CAST(number_of_laps AS DOUBLE) AS a, CAST(last_lap AS DOUBLE) AS b
  FROM result JOIN driven USING (session_key, driver_number)
  UNION ALL
  SELECT 'finish', session_key, driver_number, r.position, f.position
  FROM result r JOIN finish f USING (session_key, driver_number)
  UNION ALL
  SELECT 'stints', session_key, driver_number, last_lap, lap_end
  FROM driven JOIN last_stint USING (session_key, driver_number)
  UNION ALL
  SELECT 'points', session_key, driver_number, points, points_current - points_start
  FROM result JOIN championship_drivers USING (session_key, driver_number)
  UNION ALL
  SELECT 'stop', session_key, driver_number, lap, lap_start FROM matched
)
SELECT * FROM compared WHERE a <> b
