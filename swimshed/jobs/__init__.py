"""Batch jobs that read from input paths and persist their results. All are safe to interrupt and rerun."""
