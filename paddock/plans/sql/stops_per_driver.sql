-- Distribution of stops per car and race per year, tenths, halves to even.
WITH c AS (
  SELECT s.year, st.session_key, st.driver_number, max(st.stint_number) - 1 AS pit_stops
  FROM (SELECT DISTINCT * FROM stints) st JOIN sessions s USING (session_key)
  WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025)
    AND st.lap_start IS NOT NULL AND st.lap_end IS NOT NULL
  GROUP BY ALL
)
SELECT year, count(pit_stops) AS count,
  CAST(round_even(CAST(avg(pit_stops) AS DECIMAL(38,10)), 1) AS DOUBLE) AS mean,
  CAST(round_even(CAST(stddev_samp(pit_stops) AS DECIMAL(38,10)), 1) AS DOUBLE) AS std,
  CAST(min(pit_stops) AS DOUBLE) AS min,
  CAST(round_even(CAST(quantile_cont(pit_stops, 0.25) AS DECIMAL(38,10)), 1) AS DOUBLE) AS q25,
  CAST(round_even(CAST(quantile_cont(pit_stops, 0.5) AS DECIMAL(38,10)), 1) AS DOUBLE) AS q50,
  CAST(round_even(CAST(quantile_cont(pit_stops, 0.75) AS DECIMAL(38,10)), 1) AS DOUBLE) AS q75,
  CAST(max(pit_stops) AS DOUBLE) AS max
FROM c GROUP BY year
