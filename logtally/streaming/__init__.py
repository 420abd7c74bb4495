"""Structured Streaming jobs: checkpointed, resumable, each batch written once."""
