"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs compose the library's operators with default settings and write any output to a new scratch directory.
To configure the output path or other settings, call the underlying functions or use the CLI.
"""
