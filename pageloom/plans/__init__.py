"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``. If it is omitted, they write to scratch space, which
is available for the lifetime of the Spark application.
"""
