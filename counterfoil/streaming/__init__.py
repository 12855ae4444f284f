"""Structured Streaming jobs. Each has its own directory and can be stopped and restarted.

None of them uses a watermark, because a ledger must not drop late-arriving rows.
"""
