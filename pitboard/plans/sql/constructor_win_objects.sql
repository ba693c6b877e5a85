SELECT constructor, '{' || string_agg(format('"{}":{}', year, wins), ',' ORDER BY year) || '}' AS wins_by_year
FROM team_wins
GROUP BY constructor
