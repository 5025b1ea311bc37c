"""Batch jobs, which move data between connectors, and reports, which return a DataFrame."""
