"""Data sources and sinks: captured datasets, tables, topics and shared directories."""
