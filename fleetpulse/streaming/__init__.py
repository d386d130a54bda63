"""Structured Streaming jobs over the GPS topic and their idempotent, checkpointed sinks."""
