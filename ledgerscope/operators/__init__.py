"""Reusable DataFrame operators: aggregates, checked joins, rankings and graph algorithms."""
