"""Incremental jobs on Structured Streaming.

Each job stores its checkpoint and tables in one folder and can be stopped and resumed from it at any time. By
default, a run processes the available data and stops; with ``every``, it keeps running at that trigger interval.
No job uses a watermark, because late data must never be dropped.
"""
