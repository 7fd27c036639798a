"""Structured Streaming jobs. Each stores its checkpoint and output in one directory; see ``job.StreamJob``."""
