-- Mean clean lap time per car number with the fastest and slowest flagged.
WITH c AS (
  SELECT driver_number, count(*) AS laps, avg(lap_duration) AS avg_lap
  FROM (SELECT * FROM (SELECT DISTINCT * FROM laps) WHERE lap_duration IS NOT NULL AND NOT isnan(lap_duration) AND duration_sector_1 IS NOT NULL AND NOT isnan(duration_sector_1) AND duration_sector_2 IS NOT NULL AND NOT isnan(duration_sector_2) AND duration_sector_3 IS NOT NULL AND NOT isnan(duration_sector_3) AND i1_speed IS NOT NULL AND NOT isnan(i1_speed) AND st_speed IS NOT NULL AND NOT isnan(st_speed) AND is_pit_out_lap = false) GROUP BY driver_number
)
SELECT driver_number, laps, avg_lap,
       avg_lap = min(avg_lap) OVER () AS is_fastest,
       avg_lap = max(avg_lap) OVER () AS is_slowest
FROM c ORDER BY avg_lap
