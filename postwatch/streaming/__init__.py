"""Structured Streaming jobs: live tagging, running counters and snapshots."""
