"""Structured Streaming jobs: record files and id list files processed as they land."""
