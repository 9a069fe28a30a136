"""Structured Streaming jobs. Each output has its own checkpoint and resumes from it on restart."""
