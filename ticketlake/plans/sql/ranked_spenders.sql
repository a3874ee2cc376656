SELECT CAST(row_number() OVER (ORDER BY total_fees_paid DESC, person_id, full_name) AS INT) AS rank, *
FROM top_spenders
