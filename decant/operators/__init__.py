"""Domain-agnostic DataFrame operators designed for skewed data, where one key may hold most of the rows."""
