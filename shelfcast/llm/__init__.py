"""Operators that prepare a text corpus for training language models.

Nothing else in shelfcast imports this subpackage. See ``README.md`` in this directory for the
operator reference. The ``queries`` module applies each operator to the tables in a data directory.
"""
