"""Structured Streaming jobs that commit each micro-batch as one warehouse version."""
