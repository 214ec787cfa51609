-- Laps with their tyre, and the weather and position at their start.
WITH l AS (
  SELECT DISTINCT session_key, driver_number, lap_number, date_start,
    CASE WHEN NOT isnan(lap_duration) THEN lap_duration END AS lap_duration,
    is_pit_out_lap
  FROM laps
), fitted AS (
  SELECT l.session_key, l.driver_number, l.lap_number, t.compound,
    t.tyre_age_at_start + l.lap_number - t.lap_start AS tyre_age
  FROM l JOIN (SELECT DISTINCT * FROM stints) t USING (session_key, driver_number)
  WHERE l.lap_number BETWEEN t.lap_start AND t.lap_end
  QUALIFY row_number() OVER (PARTITION BY l.session_key, l.driver_number,
    l.lap_number ORDER BY t.stint_number DESC) = 1
), air AS (
  SELECT session_key, TRY_CAST(date AS TIMESTAMPTZ) AS ts,
    CASE WHEN NOT isnan(air_temperature) THEN air_temperature END AS air_temperature,
    CASE WHEN NOT isnan(track_temperature) THEN track_temperature END AS track_temperature,
    CASE WHEN NOT isnan(rainfall) THEN rainfall END AS rainfall
  FROM weather WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, ts ORDER BY date DESC) = 1
), place AS (
  SELECT session_key, driver_number, TRY_CAST(date AS TIMESTAMPTZ) AS ts,
    max(position) AS position
  FROM positions WHERE position IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT l.session_key, l.driver_number, l.lap_number, s.year, s.session_name,
  l.lap_duration, l.is_pit_out_lap, f.compound, f.tyre_age,
  a.air_temperature, a.track_temperature, a.rainfall, p.position
FROM l JOIN sessions s USING (session_key)
LEFT JOIN fitted f USING (session_key, driver_number, lap_number)
ASOF LEFT JOIN air a
  ON a.session_key = l.session_key AND a.ts <= CAST(l.date_start AS TIMESTAMPTZ)
ASOF LEFT JOIN place p
  ON p.session_key = l.session_key AND p.driver_number = l.driver_number
  AND p.ts <= CAST(l.date_start AS TIMESTAMPTZ)
