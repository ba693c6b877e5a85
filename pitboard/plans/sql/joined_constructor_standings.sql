SELECT constructor_standing_id, series_id, year, round, constructor_id, constructor, points, position
FROM chart_team_standings
