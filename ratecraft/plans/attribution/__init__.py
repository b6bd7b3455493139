"""Explain the approved boosted model and derive rating factors from it."""
