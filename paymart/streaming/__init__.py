"""Streaming jobs that update tables incrementally.

These jobs use no watermarks, because a payment must be counted however late it is recorded. Each produces the same
final result regardless of arrival order, batch boundaries and restarts.
"""
