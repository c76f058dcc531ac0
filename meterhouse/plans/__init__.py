"""Idempotent batch jobs that read from the inputs or the lake and write to the lake."""
