"""Domain-agnostic DataFrame operators: ordered series, windows, runs, sessions and time joins."""
