"""Restartable Structured Streaming jobs over landed report and chart files."""
