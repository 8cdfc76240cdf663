"""Reusable DataFrame operators: classification, author entries, pairs, ranking, graphs."""
