-- Lap-time statistics per session name and year over all timed laps.
SELECT s.session_name, s.year,
  CAST(round(CAST(avg(l.lap_duration) AS DECIMAL(38,10)), 3) AS DOUBLE) AS avg_lap,
  CAST(round(CAST(min(l.lap_duration) AS DECIMAL(38,10)), 3) AS DOUBLE) AS fastest_lap,
  CAST(round(CAST(max(l.lap_duration) AS DECIMAL(38,10)), 3) AS DOUBLE) AS slowest_lap,
  CAST(round(CAST(stddev_samp(l.lap_duration) AS DECIMAL(38,10)), 3) AS DOUBLE) AS std_lap,
  count(*) AS laps
FROM (SELECT DISTINCT * FROM laps) l JOIN sessions s USING (session_key)
WHERE l.lap_duration IS NOT NULL AND NOT isnan(l.lap_duration)
GROUP BY s.session_name, s.year
