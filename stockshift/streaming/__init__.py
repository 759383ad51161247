"""Incremental staging with Structured Streaming.

Both streams read extract files as they arrive in a folder and keep their
progress in a checkpoint folder, so a stop and restart neither loses nor
repeats rows.
"""

from stockshift.streaming.staging import stage_items_stream, sales_lines_stream

__all__ = ["stage_items_stream", "sales_lines_stream"]
