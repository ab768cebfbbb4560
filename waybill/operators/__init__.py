"""Reusable DataFrame operators: cleaning, joins, sequences, reports, quality checks."""
