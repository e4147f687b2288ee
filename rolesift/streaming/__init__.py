"""Structured Streaming jobs.

Each job checkpoints to its output folder and resumes from there. Given a trigger interval ``every``, such as
``"1 minute"``, it runs until stopped; otherwise it processes the available data and returns. Results are independent
of arrival order, batch boundaries and restarts, and the ``read_`` functions are safe to call while a job is running.
"""
