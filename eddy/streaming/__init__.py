"""Structured Streaming jobs: sources to checkpointed, replay-safe tables and live views."""
