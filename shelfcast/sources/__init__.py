"""Readers for Parquet tables, delivered CSV files and workbooks, and JSON training reports."""
