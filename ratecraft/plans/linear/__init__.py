"""Generalised linear models of frequency, severity, pure premium and retention."""
