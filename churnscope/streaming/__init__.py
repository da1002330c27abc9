"""Incremental versions of the session and event reports (Structured Streaming)."""
