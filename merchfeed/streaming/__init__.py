"""Structured Streaming jobs over the change feeds of cells, articles and characteristics.

Rows can arrive months late and must still be processed, so no job sets an event-time watermark.
Instead, each result is built by a merge that is independent of arrival order.
"""
