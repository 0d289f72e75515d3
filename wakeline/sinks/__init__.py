"""Sinks with atomic, idempotent writes."""
