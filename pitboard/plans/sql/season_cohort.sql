SELECT year, place AS rank, constructor_id, position, points FROM team_finals WHERE place <= 10
