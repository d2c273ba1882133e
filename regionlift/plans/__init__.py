"""Batch jobs that write tables. All are safe to rerun after an interruption."""
