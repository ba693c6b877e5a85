SELECT DISTINCT year, by_position FROM team_finals
