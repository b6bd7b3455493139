"""Credibility-weighted district rates that blend district and portfolio experience."""
