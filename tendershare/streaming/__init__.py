"""Structured Streaming jobs. Each maintains a warehouse table and counts every input exactly once across restarts.

No watermarks are used, because contracts and corrections can arrive weeks late and must never be dropped.
"""
