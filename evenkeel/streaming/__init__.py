"""Streaming tables that are updated incrementally as files arrive.

No stream uses a watermark, so late data is never dropped. Results are independent of micro-batch
boundaries, arrival order and restarts.
"""
