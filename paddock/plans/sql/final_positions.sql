-- Each car's last position record per qualifying or race session up to 2025.
WITH p AS (
  SELECT DISTINCT * FROM positions
), parsed AS (
  SELECT session_key, driver_number, position,
         TRY_CAST(date AS TIMESTAMPTZ) AS ts
  FROM p
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY session_key, driver_number
           ORDER BY ts DESC, (position IS NULL) DESC, position DESC) AS rn
  FROM parsed WHERE ts IS NOT NULL
)
SELECT r.session_key, r.driver_number, r.position,
       s.session_name AS session_type, s.year,
       CAST(r.driver_number AS VARCHAR) || '_' || CAST(r.session_key AS VARCHAR)
         AS driver_session_key
FROM ranked r JOIN sessions s USING (session_key)
WHERE r.rn = 1 AND s.session_name IN ('Qualifying', 'Race') AND s.year <= 2025
