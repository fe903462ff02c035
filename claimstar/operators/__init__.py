"""Domain-agnostic DataFrame operators that are resistant to key skew."""
