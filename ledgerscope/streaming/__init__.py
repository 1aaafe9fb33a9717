"""Structured Streaming jobs that keep the reports current as export lines arrive."""
