"""Policy rating from factor tables, and factor table comparison."""
