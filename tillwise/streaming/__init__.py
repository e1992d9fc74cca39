"""Structured Streaming jobs over the message feed, and the tables they
keep: batch logs that commit each micro-batch once and upsert tables that
keep the latest row per key."""
