"""Data sources and sinks: declared schemas, source readers and published tables."""
