SELECT * FROM team_rounds
