-- All sessions for the dashboard, by year.
SELECT * FROM sessions ORDER BY year
