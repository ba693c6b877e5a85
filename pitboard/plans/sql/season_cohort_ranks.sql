SELECT year, round, rank, constructor_id FROM cohort_ranks
