"""Batch jobs that write data: loads, reloads, upserts and report exports."""
