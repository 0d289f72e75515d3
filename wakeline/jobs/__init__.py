"""Batch jobs that run operators and publish their results."""
