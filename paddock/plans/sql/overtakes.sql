-- Pairs of cars that changed order from one race lap to the next.
WITH race AS (
  SELECT DISTINCT l.session_key, l.driver_number, l.lap_number, l.date_start,
    l.lap_duration
  FROM laps l JOIN sessions s USING (session_key) WHERE s.session_name = 'Race'
), ended AS (
  SELECT r.session_key, r.driver_number, r.lap_number, coalesce(n.date_start,
    CASE WHEN NOT isnan(r.lap_duration) THEN r.date_start
      + to_microseconds(CAST(round(r.lap_duration * 1e6) AS BIGINT)) END) AS lap_end
  FROM race r LEFT JOIN race n ON n.session_key = r.session_key
    AND n.driver_number = r.driver_number AND n.lap_number = r.lap_number + 1
), placed AS (
  SELECT session_key, driver_number, lap_number, row_number() OVER (
    PARTITION BY session_key, lap_number ORDER BY lap_end, driver_number) AS place
  FROM ended WHERE lap_end IS NOT NULL
), moved AS (
  SELECT b.session_key, b.driver_number, b.lap_number, a.place AS before, b.place
  FROM placed a JOIN placed b ON a.session_key = b.session_key
    AND a.driver_number = b.driver_number AND a.lap_number = b.lap_number - 1
  WHERE b.lap_number > 1
)
SELECT a.session_key, a.lap_number, a.driver_number,
  b.driver_number AS passed_number, EXISTS (
    SELECT 1 FROM pit p WHERE p.session_key = a.session_key
      AND (p.driver_number = a.driver_number OR p.driver_number = b.driver_number)
      AND (p.lap_number = a.lap_number OR p.lap_number = a.lap_number - 1)
  ) AS through_pits
FROM moved a JOIN moved b USING (session_key, lap_number)
WHERE a.before > b.before AND a.place < b.place
