"""Reference DuckDB queries that define each job's expected output. They are not tuned for speed.

Each query is stored in the ``sql`` folder of its job's package and is named after the job. The
tests run it on the same input tables and compare the results.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference SQL query."""
    return _sql_file(job).is_file()


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs, such as ``sales``, that a query may reference."""
    shared_ctes = (
        files("shelfcast.plans") / "sql" / "shared_relations.sql"
    ).read_text()
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def sql_for(job: Callable) -> str:
    """Return the job's full reference query, which reads views named after the input tables."""
    return with_shared_relations(_sql_file(job).read_text())
