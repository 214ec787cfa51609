-- Per team with at least three stops: fastest, median, slowest and the gap.
WITH t AS (
  SELECT team_name, count(*) AS n_stops,
    round(CAST(min(pit_duration) AS DECIMAL(18,3)), 2) AS fastest_s,
    round(quantile_cont(CAST(pit_duration AS DECIMAL(18,3)), 0.5), 2) AS median_s,
    round(CAST(max(pit_duration) AS DECIMAL(18,3)), 2) AS slowest_s
  FROM (SELECT p.session_key, p.driver_number, p.lap_number, CAST(p.date AS TIMESTAMPTZ) AS date, p.pit_duration, p.lane_duration, s.year, st.compound, d.name_acronym, trim(d.team_name) AS team_name FROM (SELECT DISTINCT * FROM pit) p JOIN sessions s USING (session_key) JOIN (SELECT DISTINCT session_key, driver_number, lap_start, compound FROM stints) st ON st.session_key = p.session_key AND st.driver_number = p.driver_number AND st.lap_start = p.lap_number + 1 LEFT JOIN (SELECT DISTINCT session_key, driver_number, name_acronym, team_name FROM drivers) d ON d.session_key = p.session_key AND d.driver_number = p.driver_number WHERE s.session_name = 'Race' AND s.year IN (2023, 2024, 2025) AND p.pit_duration IS NOT NULL AND NOT isnan(p.pit_duration) AND st.compound IS NOT NULL) GROUP BY team_name HAVING count(*) >= 3
)
SELECT team_name, n_stops, CAST(fastest_s AS DOUBLE) AS fastest_s,
       CAST(median_s AS DOUBLE) AS median_s, CAST(slowest_s AS DOUBLE) AS slowest_s,
       CAST(round(slowest_s - median_s, 2) AS DOUBLE) AS worst_vs_median_gap
FROM t
