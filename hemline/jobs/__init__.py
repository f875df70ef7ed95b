"""Batch jobs with side effects: each reads sources, writes targets and records an audit entry.

Each job is a function that takes a ``Run``. A companion query function takes ``(spark, data_dir)``, runs the
job and returns its output. Additional keyword arguments to the query set fields of ``Run``.
"""
