SELECT * RENAME (rank AS position) FROM ranked_months
