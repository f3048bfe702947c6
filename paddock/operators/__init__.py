"""Reusable DataFrame operators: deduplication, joins, ranking, running sums, graphs."""
