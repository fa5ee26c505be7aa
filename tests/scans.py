"""Capture file scan metrics from Spark actions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _iter_java_collection(collection) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


@contextmanager
def recorded_scans(spark: SparkSession, path: str) -> Iterator[list[dict[str, str]]]:
    """Yield a list that is filled on exit with metrics of non-empty Parquet scans under ``path``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []
    listener_bus = spark._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    last_execution = status_store.executionsList().lastOption()
    execution_id = (
        last_execution.get().executionId() if last_execution.isDefined() else -1
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        yield scans
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    listener_bus.waitUntilEmpty()
    for execution_id in range(
        execution_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        values = status_store.executionMetrics(execution_id)
        values = {pair._1(): pair._2() for pair in _iter_java_collection(values)}
        for node in _iter_java_collection(
            status_store.planGraph(execution_id).allNodes()
        ):
            if node.name().startswith("Scan parquet") and path in node.desc():
                metrics = {
                    m.name(): values.get(m.accumulatorId())
                    for m in _iter_java_collection(node.metrics())
                }
                if metrics["number of output rows"] not in (None, "0"):
                    scans.append(metrics)
