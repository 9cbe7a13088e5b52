"""Structured Streaming forms of the ingest and load jobs."""

from siltworks.streaming.daily import add_totals, batch_totals, read_daily_steps, start_daily_steps

__all__ = [
    "read_daily_steps",
    "add_totals",
    "batch_totals",
    "start_daily_steps",
]
