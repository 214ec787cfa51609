-- Distinct driver rows of sessions with every required attribute present somewhere.
WITH d AS (SELECT DISTINCT * FROM drivers),
ok AS (
  SELECT session_key FROM d GROUP BY session_key
  HAVING count(full_name) > 0 AND count(name_acronym) > 0
     AND count(driver_number) > 0 AND count(team_name) > 0
     AND count(country_code) > 0
)
SELECT d.* FROM d JOIN ok USING (session_key)
