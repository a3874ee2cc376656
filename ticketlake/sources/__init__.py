"""Data sources and sinks: landing files, archives and stored tables."""
