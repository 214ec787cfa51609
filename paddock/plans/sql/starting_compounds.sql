-- First-stint compounds per year.
SELECT year, compound, count(*) AS freq FROM (SELECT st.session_key, st.driver_number, st.stint_number, st.compound, s.year, st.lap_end - st.lap_start + 1 AS stint_length FROM (SELECT DISTINCT * FROM stints) st JOIN sessions s USING (session_key) WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025) AND st.lap_start IS NOT NULL AND st.lap_end IS NOT NULL)
WHERE stint_number = 1 AND compound IS NOT NULL GROUP BY year, compound
