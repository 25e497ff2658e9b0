"""Structured Streaming jobs. Each resumes from its own checkpoint in the warehouse."""
