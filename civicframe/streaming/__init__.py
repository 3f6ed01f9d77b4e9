"""Structured Streaming jobs that incrementally update stored tables as responses and declarations arrive.

No job drops late rows unless configured to, and results do not depend on batch boundaries, arrival order or restarts.
Each job is a class: ``writer(stream)`` returns a stream writer to start with any trigger, and ``read()`` returns the
current result.
"""
