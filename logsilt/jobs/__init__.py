"""Batch jobs that modify an archive. Each is safe to rerun after a crash."""
