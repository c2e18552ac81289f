"""Structured Streaming jobs over the landed feed: capture, replicate, route, de-duplicate."""
