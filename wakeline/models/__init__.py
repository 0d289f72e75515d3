"""Models of write latency, write failures, change volume and service health."""
