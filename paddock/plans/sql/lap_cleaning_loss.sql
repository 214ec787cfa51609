-- Rows before and after lap cleaning.
WITH b AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM laps)),
     a AS (SELECT count(*) AS n FROM (SELECT * FROM (SELECT DISTINCT * FROM laps) WHERE lap_duration IS NOT NULL AND NOT isnan(lap_duration) AND duration_sector_1 IS NOT NULL AND NOT isnan(duration_sector_1) AND duration_sector_2 IS NOT NULL AND NOT isnan(duration_sector_2) AND duration_sector_3 IS NOT NULL AND NOT isnan(duration_sector_3) AND i1_speed IS NOT NULL AND NOT isnan(i1_speed) AND st_speed IS NOT NULL AND NOT isnan(st_speed) AND is_pit_out_lap = false))
SELECT b.n AS rows_before, a.n AS rows_after, b.n - a.n AS rows_removed,
       CASE WHEN b.n > 0 THEN 100.0 * (b.n - a.n) / b.n END AS pct_removed
FROM a, b
