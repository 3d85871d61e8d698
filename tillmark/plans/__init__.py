"""Idempotent jobs that read from a warehouse and write their results back to it."""
