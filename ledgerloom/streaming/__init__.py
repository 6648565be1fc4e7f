"""Structured Streaming jobs that process incoming statement files and landed rows."""
