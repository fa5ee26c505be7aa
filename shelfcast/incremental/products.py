"""The product dimension, updated incrementally as new lines change description frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import marts
from shelfcast.operators.staging import stage_sales
from shelfcast.storage.changes import KeyedTable
from shelfcast.storage.scratch import materialize


class ProductTable:
    """Each product's most frequent description, backed by line counts per description."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "stock_code string, description string"
        self.rows = KeyedTable(spark, f"{folder}/products", schema, ["stock_code"])
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            f"{schema}, n_lines bigint",
            ["stock_code", "description"],
        )

    def apply(self, lines_df: DataFrame, change_id: int) -> None:
        """Ingest raw lines and recompute the most frequent description of each affected product."""
        new_counts_df = materialize(marts.description_counts(stage_sales(lines_df)))
        counts_df = (
            self._counts.lookup(
                new_counts_df.select("stock_code").distinct(), before=change_id
            )
            .unionByName(new_counts_df)
            .groupBy("stock_code", "description")
            .agg(F.sum("n_lines").alias("n_lines"))
        )
        self.rows.upsert(
            marts.most_frequent_descriptions(self._counts.upsert(counts_df, change_id)),
            change_id,
        )
