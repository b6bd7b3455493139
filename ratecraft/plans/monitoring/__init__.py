"""Drift monitoring for production models, with follow-up actions and supporting evidence."""
