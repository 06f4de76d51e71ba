"""Structured Streaming jobs. Restarting with the same output directory neither drops nor duplicates rows."""
