"""Models trained on historical sales."""
