"""Connectors for event sources and sinks: topics, archives and tables."""
