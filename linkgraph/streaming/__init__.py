"""Structured Streaming jobs over the edit stream and a watched dump folder."""
