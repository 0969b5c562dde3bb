"""Structured Streaming jobs. Each reads from a landing directory and stores its checkpoint next to its output."""
