-- Lap time, sector sum and difference per clean lap, 3 decimals, halves up.
SELECT session_key, driver_number, lap_number,
  CAST(round(CAST(lap_duration AS DECIMAL(20,9)), 3) AS DOUBLE) AS lap_duration,
  CAST(round(CAST(duration_sector_1 AS DECIMAL(20,9)) + CAST(duration_sector_2 AS DECIMAL(20,9))
             + CAST(duration_sector_3 AS DECIMAL(20,9)), 3) AS DOUBLE) AS sector_sum,
  CAST(round(CAST(lap_duration AS DECIMAL(20,9)) - (CAST(duration_sector_1 AS DECIMAL(20,9))
             + CAST(duration_sector_2 AS DECIMAL(20,9)) + CAST(duration_sector_3 AS DECIMAL(20,9))), 3)
       AS DOUBLE) AS difference
FROM (SELECT * FROM (SELECT DISTINCT * FROM laps) WHERE lap_duration IS NOT NULL AND NOT isnan(lap_duration) AND duration_sector_1 IS NOT NULL AND NOT isnan(duration_sector_1) AND duration_sector_2 IS NOT NULL AND NOT isnan(duration_sector_2) AND duration_sector_3 IS NOT NULL AND NOT isnan(duration_sector_3) AND i1_speed IS NOT NULL AND NOT isnan(i1_speed) AND st_speed IS NOT NULL AND NOT isnan(st_speed) AND is_pit_out_lap = false)
