"""Structured Streaming jobs that incrementally update tables as catchments and pools arrive.

Files can arrive days late and be redelivered at any time, so no job uses a watermark. Every write is
idempotent on its batch ID, so restarting from the checkpoint neither loses nor duplicates data.
"""
