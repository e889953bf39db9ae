"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write output also take
``output_dir``. Each job is defined alongside the DataFrame transformations it is built from.
"""
