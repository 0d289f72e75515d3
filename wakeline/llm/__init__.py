"""Operators that turn raw text into training data: filtering, deduplication, tokenization and packing."""
