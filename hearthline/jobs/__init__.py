"""Batch jobs that write to a warehouse. Each table write is atomic, and jobs are safe to rerun after a failure."""
