"""Readers and writers for input tables, CSV directories, job outputs and the time-series store."""
