-- Share of each year's stints per compound, tenths, halves to even.
WITH c AS (
  SELECT year, compound, count(*) AS stints FROM (SELECT st.session_key, st.driver_number, st.stint_number, st.compound, s.year, st.lap_end - st.lap_start + 1 AS stint_length FROM (SELECT DISTINCT * FROM stints) st JOIN sessions s USING (session_key) WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025) AND st.lap_start IS NOT NULL AND st.lap_end IS NOT NULL)
  WHERE compound IS NOT NULL GROUP BY year, compound
)
SELECT year, compound, stints,
  CAST(round_even(CAST(100.0 * stints / sum(stints) OVER (PARTITION BY year) AS DECIMAL(38,10)), 1) AS DOUBLE) AS pct
FROM c
