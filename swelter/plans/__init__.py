"""Batch jobs, grouped by subject.

A job is a function of ``(spark, data_dir)`` that reads the input tables and returns its result.
Its options are keyword arguments. A job that writes data takes an ``output`` directory; see
:mod:`swelter.sinks.output`. Each job is defined alongside the transformation it applies, which
accepts DataFrames from any source.
"""
