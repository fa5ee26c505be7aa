"""Persisted tables that are updated incrementally instead of being rebuilt.

Each has ``apply(df, change)``, which reads the table as it was before that change number and
upserts only the affected keys. Applying a change is idempotent, so the method works for both
a batch merge and a stream's ``foreachBatch``.
"""
