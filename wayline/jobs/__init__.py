"""Batch jobs that connect operators to their sinks and are safe to rerun after an interruption."""
