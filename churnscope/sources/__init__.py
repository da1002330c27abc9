"""Typed readers, writers and the versioned result store."""
