SELECT * EXCLUDE (replaced_at) FROM ticket_versions WHERE replaced_at IS NULL
