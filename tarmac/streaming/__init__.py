"""Structured Streaming ingest of the feeds and the document dump, and lateness accounting."""
