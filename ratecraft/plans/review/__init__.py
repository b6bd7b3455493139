"""End-to-end rate review, from policy data to prices."""
