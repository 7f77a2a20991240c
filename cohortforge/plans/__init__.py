"""The study's jobs and reports. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write output also accept a ``Store``; by default they write to a new subdirectory of the shared directory.
"""
