"""Readers for input tables and writers for results, logs, versioned tables and rating engine files."""
