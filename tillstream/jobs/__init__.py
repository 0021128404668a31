"""Streaming jobs that deliver sales messages from the topic to their targets."""
