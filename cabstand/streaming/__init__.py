"""Structured Streaming jobs for the trip request and completed trip topics."""
