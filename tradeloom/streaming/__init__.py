"""Structured Streaming jobs.

Each ``start_*`` function returns running queries. A job restarted from the same checkpoint resumes
where it stopped, without losing or duplicating rows.
"""
