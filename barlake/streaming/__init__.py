"""Structured Streaming jobs that incrementally update tables as files and landings arrive.

Corrections can arrive weeks late, so no watermark could safely evict state. These jobs keep their state in
Parquet instead of the state store, and each micro-batch reads back only the dates or symbols that it
affects. Every batch handler is idempotent: replaying a batch after a restart produces the same tables.
"""
