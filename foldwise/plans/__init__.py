"""Runnable jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write tables also take ``out_dir``; without it they write to a new directory under
``spark.checkpoint.dir``.
"""
