-- Standings of 2023-2025 with season renamed year.
SELECT season AS year, position, driver_name, team_name, points, wins
FROM driver_standings WHERE season IN (2023, 2024, 2025)
