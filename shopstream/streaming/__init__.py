"""Structured Streaming jobs: sources, the trigger runner and the streaming pipelines."""
