SELECT count(*) AS rows_before, count(*) FILTER (of_age) AS rows_after FROM scoped_results WHERE source = 'race'
