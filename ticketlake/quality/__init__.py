"""Data quality audits for data dropped, nulled or duplicated by ingestion, cleaning and joins."""
