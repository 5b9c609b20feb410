"""Data sources and sinks: topics, indexes, landed files and stored tables."""
