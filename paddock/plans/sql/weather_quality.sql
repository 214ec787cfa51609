-- Total, present and missing values of each weather measure.
WITH w AS (SELECT DISTINCT * FROM weather),
counts AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE air_temperature IS NOT NULL AND NOT isnan(air_temperature)) AS air_temperature,
    count(*) FILTER (WHERE humidity IS NOT NULL AND NOT isnan(humidity)) AS humidity,
    count(*) FILTER (WHERE pressure IS NOT NULL AND NOT isnan(pressure)) AS pressure,
    count(*) FILTER (WHERE rainfall IS NOT NULL AND NOT isnan(rainfall)) AS rainfall,
    count(*) FILTER (WHERE track_temperature IS NOT NULL AND NOT isnan(track_temperature)) AS track_temperature,
    count(*) FILTER (WHERE wind_direction IS NOT NULL AND NOT isnan(wind_direction)) AS wind_direction,
    count(*) FILTER (WHERE wind_speed IS NOT NULL AND NOT isnan(wind_speed)) AS wind_speed
  FROM w
), long AS (
  UNPIVOT counts
  ON air_temperature, humidity, pressure, rainfall, track_temperature, wind_direction, wind_speed
  INTO NAME column_name VALUE present
)
SELECT column_name, total, present, total - present AS missing FROM long
