"""Structured Streaming jobs that keep the attribution tables current as feeds arrive."""
