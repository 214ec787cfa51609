-- Rows, copies and missing cars of every session in every feed.
WITH counted AS (
  SELECT 'drivers' AS feed, session_key, count(*) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers) d WHERE d.session_key = t.session_key) AS n_rows
  FROM drivers t GROUP BY session_key
  UNION ALL
  SELECT 'laps' AS feed, session_key, count(*) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM laps) d WHERE d.session_key = t.session_key) AS n_rows
  FROM laps t GROUP BY session_key
  UNION ALL
  SELECT 'positions' AS feed, session_key, count(*) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM positions) d WHERE d.session_key = t.session_key) AS n_rows
  FROM positions t GROUP BY session_key
  UNION ALL
  SELECT 'stints' AS feed, session_key, count(*) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM stints) d WHERE d.session_key = t.session_key) AS n_rows
  FROM stints t GROUP BY session_key
  UNION ALL
  SELECT 'pit' AS feed, session_key, count(*) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM pit) d WHERE d.session_key = t.session_key) AS n_rows
  FROM pit t GROUP BY session_key
  UNION ALL
  SELECT 'session_result' AS feed, session_key, count(*) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM session_result) d WHERE d.session_key = t.session_key) AS n_rows
  FROM session_result t GROUP BY session_key
  UNION ALL
  SELECT 'championship_drivers' AS feed, session_key, count(*) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM championship_drivers) d WHERE d.session_key = t.session_key) AS n_rows
  FROM championship_drivers t GROUP BY session_key
  UNION ALL
  SELECT 'weather' AS feed, session_key, count(*) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM weather) d WHERE d.session_key = t.session_key) AS n_rows
  FROM weather t GROUP BY session_key
), seen AS (
  SELECT 'drivers' AS feed, session_key, driver_number FROM drivers
  UNION
  SELECT 'laps' AS feed, session_key, driver_number FROM laps
  UNION
  SELECT 'positions' AS feed, session_key, driver_number FROM positions
  UNION
  SELECT 'stints' AS feed, session_key, driver_number FROM stints
  UNION
  SELECT 'pit' AS feed, session_key, driver_number FROM pit
  UNION
  SELECT 'session_result' AS feed, session_key, driver_number FROM session_result
  UNION
  SELECT 'championship_drivers' AS feed, session_key, driver_number FROM championship_drivers
), keys AS (
  SELECT session_key FROM sessions UNION SELECT session_key FROM counted
), wanted AS (
  SELECT session_key, feed
  FROM keys, (SELECT DISTINCT feed FROM counted)
)
SELECT w.session_key, w.feed, s.session_name, coalesce(c.n_rows, 0) AS n_rows,
  coalesce(c.total - c.n_rows, 0) AS copies,
  CASE WHEN w.feed <> 'weather' THEN (
    SELECT count(*) FROM (SELECT DISTINCT session_key, driver_number FROM drivers) d
    WHERE d.session_key = w.session_key AND NOT EXISTS (
      SELECT 1 FROM seen x WHERE x.feed = w.feed AND x.session_key = d.session_key
        AND x.driver_number = d.driver_number)) END AS missing_cars
FROM wanted w LEFT JOIN counted c USING (session_key, feed)
LEFT JOIN sessions s USING (session_key)
