"""Column expressions for JSON parsing, timezone-naive timestamps, money, tokenization and sketches."""
