"""Batch jobs that persist their results. Each can be safely rerun after an interruption at any point."""
