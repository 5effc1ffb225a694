"""Structured Streaming jobs that incrementally update stored tables.

The jobs never drop late data, and their results do not depend on arrival order or batch boundaries.
"""
