SELECT source, grid, finish, count(*) AS entries, count(*) / sum(count(*)) OVER (PARTITION BY source, grid) AS share
FROM current_results LEFT JOIN (SELECT range::INT AS finish FROM range(1, 1000)) ON finish = position
WHERE grid IS NOT NULL
GROUP BY source, grid, finish
