"""Structured Streaming jobs that incrementally update normalized tables.

Each `maintain_*` or `ingest_*` function starts a query that writes a stream to a table set. The
matching `stream_*` function runs it on a table in a data directory until all available data has
been processed.
"""
