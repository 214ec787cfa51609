-- Compounds in stint order per car and race, counted per year and stops.
WITH per_car AS (
  SELECT year, session_key, driver_number,
         string_agg(compound, ' → ' ORDER BY stint_number) AS strategy,
         count(*) AS n
  FROM (SELECT st.session_key, st.driver_number, st.stint_number, st.compound, s.year, st.lap_end - st.lap_start + 1 AS stint_length FROM (SELECT DISTINCT * FROM stints) st JOIN sessions s USING (session_key) WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025) AND st.lap_start IS NOT NULL AND st.lap_end IS NOT NULL) GROUP BY year, session_key, driver_number
)
SELECT year, strategy, n - 1 AS stops, count(*) AS drivers
FROM per_car WHERE n > 1 GROUP BY year, strategy, n - 1
