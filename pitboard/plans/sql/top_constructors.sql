SELECT * FROM team_ranking WHERE rank <= 10
