"""Readers and writers for Bronze, Silver, Gold and the serving table."""
