-- Cars with most stops in a race, ranks 1-2 per year with ties.
WITH c AS (
  SELECT year, session_key, driver_number, max(stint_number) - 1 AS pit_stops
  FROM (SELECT st.session_key, st.driver_number, st.stint_number, st.compound, s.year, st.lap_end - st.lap_start + 1 AS stint_length FROM (SELECT DISTINCT * FROM stints) st JOIN sessions s USING (session_key) WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025) AND st.lap_start IS NOT NULL AND st.lap_end IS NOT NULL) GROUP BY year, session_key, driver_number
), r AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY pit_stops DESC) AS rank FROM c
), d AS (
  SELECT DISTINCT session_key, driver_number, name_acronym, full_name FROM drivers
)
SELECT r.year, r.rank, r.session_key, r.driver_number, d.name_acronym, d.full_name, r.pit_stops
FROM r LEFT JOIN d USING (session_key, driver_number) WHERE r.rank <= 2
