-- Unbroken spells of drivers with teams.
WITH entry AS (
  SELECT DISTINCT lower(trim(full_name)) AS driver, trim(team_name) AS team_name,
    s.date_start, d.session_key, driver_number
  FROM drivers d JOIN sessions s USING (session_key)
  WHERE trim(full_name) <> '' AND trim(team_name) <> ''
), moved AS (
  SELECT *, lag(team_name) OVER career IS DISTINCT FROM team_name AS moved
  FROM entry
  WINDOW career AS (PARTITION BY driver
    ORDER BY date_start, session_key, driver_number)
), numbered AS (
  SELECT *, count(*) FILTER (moved) OVER (PARTITION BY driver
    ORDER BY date_start, session_key, driver_number) AS spell
  FROM moved
)
SELECT driver, spell, team_name, min(date_start) AS valid_from,
  lead(min(date_start)) OVER (PARTITION BY driver ORDER BY spell) AS valid_to,
  count(*) AS entries
FROM numbered GROUP BY driver, spell, team_name
