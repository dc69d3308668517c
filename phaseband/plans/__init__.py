"""Batch jobs and reports.

A *job* takes its input and output paths. A *query* takes ``(spark, folder)``, reads the standard
tables in that data folder and returns a DataFrame. If a query runs a job, the job's output is
written to a new folder under the session's shared checkpoint folder.
"""
