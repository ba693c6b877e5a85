SELECT year, constructor_id, round, position, points, by_position, place <= 10 AS in_top_ten FROM team_finals
