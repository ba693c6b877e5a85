SELECT constructor_standing_id, race_id, year, round, constructor_id, constructor, points, position
FROM chart_team_standings
