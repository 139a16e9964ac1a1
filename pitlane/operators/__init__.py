"""Reusable DataFrame operators: shaping, joins, ranking, row expansion and graphs."""
