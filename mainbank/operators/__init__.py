"""Reusable DataFrame operators: snapshot selection, joins, aggregates, ranking."""
