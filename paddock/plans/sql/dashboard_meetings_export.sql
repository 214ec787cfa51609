-- All meetings for the dashboard, latest year first.
SELECT * FROM meetings ORDER BY year DESC
