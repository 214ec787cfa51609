-- Mean stint length and count per year and compound, halves away from zero.
SELECT year, compound,
  CAST(round(CAST(avg(stint_length) AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_length,
  count(*) AS stints
FROM (SELECT st.session_key, st.driver_number, st.stint_number, st.compound, s.year, st.lap_end - st.lap_start + 1 AS stint_length FROM (SELECT DISTINCT * FROM stints) st JOIN sessions s USING (session_key) WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025) AND st.lap_start IS NOT NULL AND st.lap_end IS NOT NULL) GROUP BY year, compound
