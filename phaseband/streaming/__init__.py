"""Structured Streaming jobs.

Each job reads Parquet files as they arrive and stores its checkpoint and tables under ``output``.
When restarted with the same paths, it resumes from its checkpoint without losing or duplicating
rows. By default it processes all available data and returns its table; with ``follow`` it keeps
running until it is interrupted.
"""
