"""Sales-transaction loading and analytics on Spark SQL and Structured Streaming."""
