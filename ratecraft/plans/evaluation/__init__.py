"""Evaluate stored predictions against subsequent claims experience."""
