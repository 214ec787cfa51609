-- Pit-crew comparison per team, 2 decimals, halves to even.
SELECT team_name, count(*) AS n_stops,
  CAST(round_even(quantile_cont(CAST(pit_duration AS DECIMAL(18,3)), 0.5), 2) AS DOUBLE) AS median,
  CAST(round_even(CAST(avg(pit_duration) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean,
  CAST(round_even(CAST(stddev_samp(pit_duration) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std,
  CAST(round_even(CAST(min(pit_duration) AS DECIMAL(38,10)), 2) AS DOUBLE) AS fastest
FROM (SELECT p.session_key, p.driver_number, p.lap_number, CAST(p.date AS TIMESTAMPTZ) AS date, p.pit_duration, p.lane_duration, s.year, st.compound, d.name_acronym, trim(d.team_name) AS team_name FROM (SELECT DISTINCT * FROM pit) p JOIN sessions s USING (session_key) JOIN (SELECT DISTINCT session_key, driver_number, lap_start, compound FROM stints) st ON st.session_key = p.session_key AND st.driver_number = p.driver_number AND st.lap_start = p.lap_number + 1 LEFT JOIN (SELECT DISTINCT session_key, driver_number, name_acronym, team_name FROM drivers) d ON d.session_key = p.session_key AND d.driver_number = p.driver_number WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025) AND p.pit_duration IS NOT NULL AND NOT isnan(p.pit_duration) AND st.compound IS NOT NULL) WHERE team_name IS NOT NULL GROUP BY team_name
