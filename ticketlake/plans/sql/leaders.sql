SELECT 'officers' AS section, rank, officer_id AS key, full_name AS label, tickets_issued AS value
FROM top_officers
UNION ALL
SELECT 'months', rank, ticket_month_str, ticket_month_str, ticket_count
FROM ranked_months WHERE rank <= 50
UNION ALL
SELECT 'spenders', rank, person_id, full_name, total_fees_paid FROM ranked_spenders
UNION ALL
SELECT 'years', position, CAST(ticket_year AS VARCHAR), CAST(ticket_year AS VARCHAR), total_tickets
FROM yearly_totals
