"""Structured Streaming jobs over arriving tickets and export lines.

Results are kept as change logs: every micro-batch writes the rows it changed
under ``batch_id=<n>``, overwriting that folder on a replay, so a restarted
query that reprocesses a batch leaves the same files. The current table is
the latest row per key across the log (see ``changelog.current``).
"""
