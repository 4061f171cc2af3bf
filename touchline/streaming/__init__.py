"""Structured Streaming jobs: live scoring, scoreboards, tracking ingest and alerts."""
