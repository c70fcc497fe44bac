"""Structured Streaming jobs: file sources, checkpointed aggregate state and idempotent sinks."""
