"""Structured Streaming jobs for the station-status feed: change filter, consumer, refresh cycle."""
