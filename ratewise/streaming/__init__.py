"""Incremental loads and monitors over landed feed documents, as Structured Streaming."""
