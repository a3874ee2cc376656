"""Reports over the cleaned tables: officers, owners, plates, revenue and trends."""
