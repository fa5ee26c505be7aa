"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also accept ``out_dir``. Rerunning with the same directory resumes from the
stored state; if it is omitted, the job starts from scratch in the shared checkpoint directory.
"""
