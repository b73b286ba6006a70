"""Batch jobs, grouped by pipeline stage.

Every job is called as ``job(spark, input_dir, out_dir=None, **options)`` and returns its result as
a DataFrame. See ``Warehouse`` for details on the input and output directories.
"""
