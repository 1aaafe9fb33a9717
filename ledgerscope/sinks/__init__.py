"""Sinks: JSON results in atomically published run folders, and typed tables."""
