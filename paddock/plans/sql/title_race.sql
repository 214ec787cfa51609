-- Standings after every race and sprint, and who can still win.
WITH scored AS (
  SELECT DISTINCT session_key, driver_number, points FROM session_result
), rounds AS (
  SELECT year, session_key, row_number() OVER season AS round,
    coalesce(sum(CASE session_name WHEN 'Race' THEN 25 ELSE 8 END) OVER (
      season ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS points_left
  FROM sessions WHERE session_name IN ('Race', 'Sprint')
    AND session_key IN (SELECT session_key FROM scored)
  WINDOW season AS (PARTITION BY year ORDER BY date_start, session_key)
), entrants AS (
  SELECT DISTINCT year, driver_number FROM scored JOIN rounds USING (session_key)
), standing AS (
  SELECT r.year, r.round, e.driver_number, r.session_key, r.points_left,
    sum(coalesce(s.points, 0)) OVER (PARTITION BY r.year, e.driver_number
      ORDER BY r.round) AS points
  FROM rounds r JOIN entrants e USING (year) LEFT JOIN scored s
    ON s.session_key = r.session_key AND s.driver_number = e.driver_number
)
SELECT year, round, driver_number, session_key, points,
  rank() OVER (PARTITION BY year, round ORDER BY points DESC) AS position,
  max(points) OVER (PARTITION BY year, round) - points AS gap,
  max(points) OVER (PARTITION BY year, round) - points <= points_left AS can_win
FROM standing
