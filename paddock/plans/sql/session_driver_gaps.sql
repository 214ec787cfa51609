-- Best clean lap per car and session, gap to the session best and rank.
WITH b AS (
  SELECT session_key, driver_number, min(lap_duration) AS best_lap, count(*) AS laps
  FROM (SELECT * FROM (SELECT DISTINCT * FROM laps) WHERE lap_duration IS NOT NULL AND NOT isnan(lap_duration) AND duration_sector_1 IS NOT NULL AND NOT isnan(duration_sector_1) AND duration_sector_2 IS NOT NULL AND NOT isnan(duration_sector_2) AND duration_sector_3 IS NOT NULL AND NOT isnan(duration_sector_3) AND i1_speed IS NOT NULL AND NOT isnan(i1_speed) AND st_speed IS NOT NULL AND NOT isnan(st_speed) AND is_pit_out_lap = false) GROUP BY session_key, driver_number
)
SELECT session_key, driver_number, best_lap,
  CAST(round(CAST(best_lap AS DECIMAL(20,9))
        - CAST(min(best_lap) OVER (PARTITION BY session_key) AS DECIMAL(20,9)), 3) AS DOUBLE)
    AS gap_to_best,
  rank() OVER (PARTITION BY session_key ORDER BY best_lap) AS rank, laps
FROM b
