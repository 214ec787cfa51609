-- Distinct result rows for the dashboard, newest session first.
SELECT DISTINCT * FROM session_result ORDER BY session_key DESC
