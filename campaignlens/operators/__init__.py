"""Reusable DataFrame operators: cleaning, joins, aggregates and the specialised
operators (approximate summaries, sampling, graph components, models)."""
