"""Data sources: Kafka topics, watched folders and recorded tables."""
