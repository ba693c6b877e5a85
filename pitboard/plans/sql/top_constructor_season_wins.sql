SELECT r.rank, constructor, w.year, w.wins
FROM team_ranking r JOIN team_wins w USING (constructor)
WHERE r.rank <= 10
