"""Batch jobs that read feeds or tables and commit to tables. Each is safe to retry after a failure."""
