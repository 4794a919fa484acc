"""Structured Streaming jobs over the carrier record feed and the mapping edits."""
