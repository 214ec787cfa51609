-- When each car ends each race lap, its place and its gaps.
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
)
SELECT session_key, driver_number, lap_number, lap_end,
  CASE WHEN lap_end IS NOT NULL THEN row_number() OVER lap END AS position,
  (epoch_us(lap_end) - epoch_us(min(lap_end) OVER lap)) / 1e6 AS gap_to_leader,
  (epoch_us(lap_end) - epoch_us(lag(lap_end) OVER lap)) / 1e6 AS gap_ahead
FROM ended
WINDOW lap AS (PARTITION BY session_key, lap_number
  ORDER BY lap_end NULLS LAST, driver_number)
