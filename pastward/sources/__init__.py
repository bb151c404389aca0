"""Data sources and sinks: feeds, tables and databases."""
