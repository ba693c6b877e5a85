SELECT year, round, race_id, race, rank, driver_id, driver, points, wins
FROM race_leaders SEMI JOIN recent_years USING (year)
