"""Batch jobs: operators composed with the writes, quality checks and reports that make them safe to rerun."""
