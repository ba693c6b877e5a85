SELECT year, constructor_id, constructor FROM team_finals LEFT JOIN teams USING (constructor_id) WHERE place <= 10
