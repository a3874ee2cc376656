"""Incremental table updates, applied one load at a time."""
