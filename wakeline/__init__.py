"""Change data capture on Spark: replicate a document change stream through a topic into a keyed table."""

__version__ = "0.1.0"
