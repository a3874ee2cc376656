"""The batch job: raw (bronze), cleaned (silver) and aggregate (gold) tables, and the answers."""
