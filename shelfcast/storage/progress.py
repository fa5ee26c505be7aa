"""Track the completed stages of a run so that a restart can skip them."""

import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.storage import files

logger = logging.getLogger(__name__)


class RunProgress:
    """Tracks a run's completed stages in one small JSON file per stage.

    Each record references the previous stage's attempt ID. Rerunning a stage therefore invalidates
    all downstream records, even if the run is interrupted before it reaches them.
    """

    def __init__(self, spark: SparkSession, folder: str, restart_at: str | None = None):
        self._spark = spark
        self._folder = folder
        self._restart_at = restart_at
        self._previous_attempt: str | None = None

    def stage(self, name: str, stage_fn: Callable[[], Any]) -> Any:
        """Return the recorded result or run ``stage_fn``, whose result must be JSON-serializable."""
        path = f"{self._folder}/{name}.json"
        record = (
            None if name == self._restart_at else files.read_json(self._spark, path)
        )
        if record and record["follows"] == self._previous_attempt:
            logger.info("stage %s has already finished", name)
        else:
            logger.info("running stage %s", name)
            record = {
                "attempt": uuid.uuid4().hex,
                "follows": self._previous_attempt,
                "result": stage_fn(),
            }
            files.write_json(self._spark, path, record)
        self._previous_attempt = record["attempt"]
        return record["result"]
