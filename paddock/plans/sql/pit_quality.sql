-- One-row health check of the race stop table.
SELECT count(*) AS n_stops, count(DISTINCT year) AS n_years,
  count(*) FILTER (WHERE pit_duration IS NOT NULL AND NOT isnan(pit_duration)) AS pit_duration_present,
  count(*) FILTER (WHERE lane_duration IS NOT NULL AND NOT isnan(lane_duration)) AS lane_duration_present,
  count(*) FILTER (WHERE NOT coalesce(pit_duration = lane_duration AND NOT isnan(lane_duration), false)) AS n_differ,
  count(*) FILTER (WHERE NOT coalesce(pit_duration = lane_duration AND NOT isnan(lane_duration), false)) = 0 AS always_equal
FROM (SELECT p.session_key, p.driver_number, p.lap_number, CAST(p.date AS TIMESTAMPTZ) AS date, p.pit_duration, p.lane_duration, s.year, st.compound, d.name_acronym, trim(d.team_name) AS team_name FROM (SELECT DISTINCT * FROM pit) p JOIN sessions s USING (session_key) JOIN (SELECT DISTINCT session_key, driver_number, lap_start, compound FROM stints) st ON st.session_key = p.session_key AND st.driver_number = p.driver_number AND st.lap_start = p.lap_number + 1 LEFT JOIN (SELECT DISTINCT session_key, driver_number, name_acronym, team_name FROM drivers) d ON d.session_key = p.session_key AND d.driver_number = p.driver_number WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025) AND p.pit_duration IS NOT NULL AND NOT isnan(p.pit_duration) AND st.compound IS NOT NULL)
