"""Structured Streaming jobs over folders where count files land."""
