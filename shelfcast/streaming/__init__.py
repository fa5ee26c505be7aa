"""Structured Streaming jobs that incrementally update a table as Parquet files arrive.

Each job processes the available files and returns its table. When restarted with the same
``out_dir``, it resumes from its checkpoint and reads only new files. No job uses a watermark,
because invoice lines can arrive months late and must still be included.
"""
