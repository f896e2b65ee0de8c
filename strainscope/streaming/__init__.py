"""Structured Streaming jobs that incrementally update stored tables as detections arrive.

Each ``start_*`` function takes a streaming DataFrame and an output directory and returns the running
query. Without an ``interval``, the query processes the available data and stops; restarting it on
the same directory resumes from its checkpoint. No job sets a watermark: rows arrive days late, and
a single skewed clock could advance the watermark by years and silently drop all subsequent rows.
"""
