SELECT * FROM ranked_months WHERE rank <= 20
