-- Race sessions at one location up to 2025.
SELECT * FROM sessions
WHERE location = 'Porto Sereno' AND session_name IN ('Race') AND year <= 2025
