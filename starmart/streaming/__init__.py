"""Structured Streaming loads over the event feeds and user snapshots."""
