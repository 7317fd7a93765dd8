"""Structured Streaming jobs over the metadata feed and the citation answers."""
