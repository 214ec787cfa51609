-- Overall distribution of race stop durations, 2 decimals, halves to even.
WITH p AS (SELECT DISTINCT * FROM pit),
stops AS (
  SELECT p.pit_duration
  FROM p JOIN sessions s USING (session_key)
  JOIN (SELECT DISTINCT session_key, driver_number, lap_start, compound FROM stints) st
    ON st.session_key = p.session_key AND st.driver_number = p.driver_number
   AND st.lap_start = p.lap_number + 1
  WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025)
    AND p.pit_duration IS NOT NULL AND NOT isnan(p.pit_duration)
    AND st.compound IS NOT NULL
)
SELECT count(pit_duration) AS count,
  CAST(round_even(CAST(avg(pit_duration) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean,
  CAST(round_even(CAST(stddev_samp(pit_duration) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std,
  CAST(round_even(CAST(min(pit_duration) AS DECIMAL(38,10)), 2) AS DOUBLE) AS min,
  CAST(round_even(quantile_cont(CAST(pit_duration AS DECIMAL(18,3)), 0.25), 2) AS DOUBLE) AS q25,
  CAST(round_even(quantile_cont(CAST(pit_duration AS DECIMAL(18,3)), 0.5), 2) AS DOUBLE) AS q50,
  CAST(round_even(quantile_cont(CAST(pit_duration AS DECIMAL(18,3)), 0.75), 2) AS DOUBLE) AS q75,
  CAST(round_even(CAST(max(pit_duration) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max
FROM stops
