"""Price optimisation for the book under portfolio constraints."""
