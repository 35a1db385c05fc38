"""Continuous versions of the jobs: Structured Streaming queries with checkpoints and sinks."""
