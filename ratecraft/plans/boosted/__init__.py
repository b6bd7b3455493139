"""Training, validating, tuning and applying boosted models."""
