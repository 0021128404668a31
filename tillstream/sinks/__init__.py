"""Sinks for databases, search servers and topics, with folder-based fallbacks."""
