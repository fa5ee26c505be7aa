"""Cache normalised lines as Parquet so that later runs can skip slow or flaky sources."""

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.headers import normalise
from shelfcast.storage import revisions
from shelfcast.storage.scratch import materialize

logger = logging.getLogger(__name__)

Source = Callable[[], DataFrame]


def read_or_build_cache(spark: SparkSession, path: str, build: Source) -> DataFrame:
    """Return the cached table at ``path``, calling ``build`` only if it is missing or incomplete.

    The cache never expires, so use a new path for each new data delivery.
    """
    if revisions.list_complete(spark, path):
        logger.info("reusing the cache at %s", path)
        return revisions.read_parquet(spark, path)
    return revisions.write_parquet(build(), path)


def read_first_available(sources: Sequence[Source]) -> DataFrame:
    """Return the rows of the first source that can be read in full.

    Spark reads lazily, so every source except the last is materialized to surface read errors.
    """
    *preferred_sources, fallback_source = sources
    for attempt, source in enumerate(preferred_sources, start=1):
        try:
            return materialize(source())
        except (PySparkException, Py4JJavaError, OSError) as error:
            logger.warning(
                "source %d cannot be read, trying the next: %.200s", attempt, error
            )
    return fallback_source()


def read_cached_lines(
    spark: SparkSession,
    path: str,
    sources: Sequence[Source],
    time_format: str | None = None,
) -> DataFrame:
    """Return the cached lines. On a miss, load the first readable source, in any Spark format."""
    return read_or_build_cache(
        spark, path, lambda: normalise(read_first_available(sources), time_format)
    )
