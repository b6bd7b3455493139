"""Storage, validation, preparation and summary jobs for the policy table."""
