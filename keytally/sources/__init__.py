"""Data sources: stored tables, feed folders, captured text and generators."""
