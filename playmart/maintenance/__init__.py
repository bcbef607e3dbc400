"""Incrementally update stored tables as new deliveries arrive. All jobs are idempotent."""
