"""Structured Streaming jobs that read export files from a landing directory.

No job drops late rows. Each stores its checkpoint alongside its output, so it can be stopped
at any point and restarted without losing or duplicating data.
"""
