"""Column expressions for timestamps, strict JSON and latency histograms."""
