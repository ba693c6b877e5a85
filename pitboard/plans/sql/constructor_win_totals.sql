SELECT
    constructor, sum(w.wins)::BIGINT AS wins, first(year ORDER BY w.wins DESC, year) AS best_year,
    list({'year': year, 'wins': w.wins} ORDER BY year) AS wins_by_year
FROM team_wins w
GROUP BY constructor
