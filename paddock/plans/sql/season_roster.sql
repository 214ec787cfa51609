-- Each year's entrants at its first race; incomplete batches skipped.
WITH first AS (
  SELECT * FROM (
    SELECT session_key, year, session_name, session_type,
           row_number() OVER (PARTITION BY year ORDER BY date_start, session_key) AS rn
    FROM sessions
    WHERE session_name = 'Race' AND year IN (2023, 2024, 2025)
  ) WHERE rn = 1
), batch AS (
  SELECT DISTINCT d.* FROM drivers d JOIN first f USING (session_key)
), ok AS (
  SELECT session_key FROM batch GROUP BY session_key
  HAVING count(full_name) > 0 AND count(name_acronym) > 0
     AND count(driver_number) > 0 AND count(country_code) > 0
     AND count(team_name) > 0
)
SELECT DISTINCT b.full_name AS name, b.name_acronym, b.driver_number AS number,
       b.country_code AS country, trim(b.team_name) AS team, f.session_key,
       f.year, f.session_name, f.session_type
FROM batch b JOIN ok USING (session_key) JOIN first f USING (session_key)
