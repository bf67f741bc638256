"""Structured Streaming jobs.

Each job is built by a function that returns a stream writer, so the caller chooses the trigger and
starts the query. The checkpoint is stored in the output folder alongside the tables, and a
restarted query resumes from it.
"""
