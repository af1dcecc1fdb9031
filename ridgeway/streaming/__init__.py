"""Jobs that incrementally update stored tables from streaming or batch input.

Results are independent of arrival order, batch boundaries and restarts. Late rows are never dropped, and
redelivered rows are deduplicated.
"""
