"""Structured Streaming jobs over feed arrivals: dedupe, live order, pit windows, upserts."""
