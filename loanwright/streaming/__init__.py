"""Structured Streaming jobs over arriving score events, payments and file drops."""
