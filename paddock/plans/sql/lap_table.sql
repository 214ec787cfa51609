-- Distinct laps of qualifying and race sessions up to 2025 with the label.
SELECT l.meeting_key, l.session_key, l.driver_number, l.lap_number, l.date_start,
  CASE WHEN isnan(duration_sector_1) THEN NULL ELSE duration_sector_1 END AS duration_sector_1,
  CASE WHEN isnan(duration_sector_2) THEN NULL ELSE duration_sector_2 END AS duration_sector_2,
  CASE WHEN isnan(duration_sector_3) THEN NULL ELSE duration_sector_3 END AS duration_sector_3,
  CASE WHEN isnan(i1_speed) THEN NULL ELSE i1_speed END AS i1_speed,
  CASE WHEN isnan(i2_speed) THEN NULL ELSE i2_speed END AS i2_speed,
  l.is_pit_out_lap,
  CASE WHEN isnan(lap_duration) THEN NULL ELSE lap_duration END AS lap_duration,
  l.segments_sector_1, l.segments_sector_2, l.segments_sector_3,
  CASE WHEN isnan(st_speed) THEN NULL ELSE st_speed END AS st_speed,
  CAST(l.driver_number AS VARCHAR) || '_' || CAST(l.session_key AS VARCHAR) AS driver_session_key
FROM (SELECT DISTINCT * FROM laps) l JOIN sessions s USING (session_key)
WHERE s.session_name IN ('Race', 'Qualifying') AND s.year <= 2025
ORDER BY l.session_key, l.driver_number, l.lap_number
