"""Runnable jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns a DataFrame.
Jobs that write output also take ``out_dir`` and write to named subdirectories of it. If it is omitted,
they use a new directory on the cluster's shared storage.
"""
