-- Runs of race laps whose median time is over 1.2 times the race's median.
WITH pace AS (
  SELECT session_key, lap_number,
    CAST(median(lap_duration) AS DECIMAL(18, 6)) AS pace
  FROM (SELECT DISTINCT session_key, driver_number, lap_number, lap_duration
        FROM laps JOIN sessions s USING (session_key)
        WHERE s.session_name = 'Race' AND NOT isnan(lap_duration))
  GROUP BY ALL
), normal AS (
  SELECT session_key, CAST(median(pace) AS DECIMAL(18, 6)) AS normal
  FROM pace GROUP BY ALL
), slow AS (
  SELECT *, lap_number - row_number() OVER (
    PARTITION BY session_key ORDER BY lap_number) AS stretch
  FROM pace JOIN normal USING (session_key) WHERE pace > 1.2 * normal
)
SELECT session_key, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
  avg(CAST(pace AS DOUBLE)) / CAST(any_value(normal) AS DOUBLE) AS slowdown
FROM slow GROUP BY session_key, stretch
