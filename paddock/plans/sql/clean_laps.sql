-- Distinct laps with lap and sector times and key speeds, not pit-out laps.
SELECT * FROM (SELECT DISTINCT * FROM laps)
WHERE lap_duration IS NOT NULL AND NOT isnan(lap_duration)
  AND duration_sector_1 IS NOT NULL AND NOT isnan(duration_sector_1)
  AND duration_sector_2 IS NOT NULL AND NOT isnan(duration_sector_2)
  AND duration_sector_3 IS NOT NULL AND NOT isnan(duration_sector_3)
  AND i1_speed IS NOT NULL AND NOT isnan(i1_speed)
  AND st_speed IS NOT NULL AND NOT isnan(st_speed)
  AND is_pit_out_lap = false
