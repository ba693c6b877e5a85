SELECT * FROM team_wins
