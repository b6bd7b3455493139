"""Conformal prediction intervals and their uses in underwriting and reserving."""
