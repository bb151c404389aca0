"""Structured Streaming jobs.

Each `start_` function returns its running query. With a trigger `interval` such as "1 minute", the query runs until
stopped. Without one, it processes the available data and terminates. Restarting with the same `checkpoint` resumes it.
"""
