"""Readers for tables, file archives and live connectors, plus a synthetic player generator."""
