"""Structured Streaming jobs that update tables with exactly-once semantics across restarts.

No job uses a watermark, so late data is never dropped. Each job persists all of its state in a
state directory and resumes when restarted with the same directory.
"""
