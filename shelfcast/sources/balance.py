"""Rebalance partitions of whole-document rows, which cost far more to parse than to read."""

from pyspark.sql import DataFrame


def repartition_documents(
    documents: DataFrame, id_column: str = "delivery_id"
) -> DataFrame:
    """Repartition documents by ``id_column`` if there are fewer partitions than cores."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism, id_column)
