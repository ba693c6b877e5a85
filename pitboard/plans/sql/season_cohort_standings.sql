SELECT * EXCLUDE (rank) FROM cohort_ranks
