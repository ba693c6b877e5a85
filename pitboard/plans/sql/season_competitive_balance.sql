WITH totals AS (
    SELECT series_id, year, constructor_id, greatest(sum(points), 0) AS total, count(*) FILTER (position = 1) AS wins
    FROM entries
    GROUP BY ALL
),
spreads AS (
    SELECT series_id, year, sum(abs(a.total - b.total)) AS spread
    FROM totals a JOIN totals b USING (series_id, year)
    GROUP BY ALL
)
SELECT
    series_id, year, count(*) AS teams, count(*) FILTER (wins > 0) AS winning_teams,
    max(total) / nullif(sum(total), 0) AS top_share,
    any_value(spread) / nullif(2 * count(*) * sum(total), 0) AS gini
FROM totals JOIN spreads USING (series_id, year)
GROUP BY ALL
