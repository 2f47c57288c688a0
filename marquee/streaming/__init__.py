"""Structured Streaming jobs over landed files; see ``jobs``."""
