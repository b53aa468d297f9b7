"""Domain-agnostic DataFrame operators, all designed to handle severe key skew."""
