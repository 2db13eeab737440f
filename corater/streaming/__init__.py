"""Structured Streaming jobs that incrementally update tables.

Ratings can arrive weeks late and device clocks can be wrong, so no job uses a watermark or drops late data.
"""
