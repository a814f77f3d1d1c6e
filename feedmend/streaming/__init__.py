"""Structured Streaming versions of the loads, with exactly-once semantics across restarts."""
