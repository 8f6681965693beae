"""Structured Streaming jobs that keep monthly revenue, first outcomes and alerts current."""
