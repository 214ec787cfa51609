-- Distinct driver rows for the dashboard, newest meeting first.
SELECT DISTINCT * FROM drivers ORDER BY meeting_key DESC
