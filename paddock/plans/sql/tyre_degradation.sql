-- Slope of race lap time on tyre age, with an intercept for every stint.
WITH clean AS (
  SELECT DISTINCT session_key, driver_number, lap_number, lap_duration FROM laps
  WHERE NOT isnan(lap_duration) AND NOT isnan(duration_sector_1)
    AND NOT isnan(duration_sector_2) AND NOT isnan(duration_sector_3)
    AND NOT isnan(i1_speed) AND NOT isnan(st_speed) AND NOT is_pit_out_lap
), fast AS (
  SELECT c.*, s.location FROM clean c JOIN sessions s USING (session_key)
  WHERE s.session_name = 'Race' AND s.year BETWEEN 2023 AND 2025
  QUALIFY CAST(lap_duration AS DECIMAL(18,6)) <= CAST(1.07 AS DECIMAL(3,2))
    * CAST(min(lap_duration) OVER (PARTITION BY session_key) AS DECIMAL(18,6))
), driven AS (
  SELECT f.location, t.compound, t.session_key, t.driver_number, t.stint_number,
    f.lap_duration AS y, t.tyre_age_at_start + f.lap_number - t.lap_start AS x
  FROM fast f JOIN (SELECT DISTINCT * FROM stints) t USING (session_key, driver_number)
  WHERE f.lap_number >= t.lap_start AND f.lap_number < t.lap_end
    AND t.compound IS NOT NULL AND t.tyre_age_at_start IS NOT NULL
), centred AS (
  SELECT location, compound, (session_key, driver_number, stint_number) AS stint,
    x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy
  FROM driven WINDOW w AS (PARTITION BY session_key, driver_number, stint_number)
)
SELECT location, compound, count(DISTINCT stint) AS stints, count(*) AS laps,
  sum(dx * dy) / nullif(sum(dx * dx), 0) AS loss_per_lap
FROM centred GROUP BY location, compound
