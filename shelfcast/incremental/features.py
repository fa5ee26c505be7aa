"""Incremental feature tables that handle late-arriving and corrected data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import features, marts
from shelfcast.operators.broadcasts import semi_join_keys
from shelfcast.operators.features import LOOKBACK
from shelfcast.operators.series import by_date, latest_rows, aggregate_daily_demand
from shelfcast.operators.staging import dated_sales
from shelfcast.schemas import PRODUCT_DAY
from shelfcast.sources.tables import stack
from shelfcast.storage.changes import AppendTable, KeyedTable
from shelfcast.storage.scratch import materialize

CODE_BUCKETS = 32


def _feature_schema(units_type: str) -> str:
    demand_fields = [
        f"{name} {units_type if 'lag' in name else 'double'}" for name in LOOKBACK.names
    ]
    return ", ".join([*demand_fields, "day_of_week int", "month int"])


class FeatureTable:
    """Features for every product-day with enough history.

    A new or updated day affects only the lags of later rows for the same product, so a change
    rewrites that product from that day on. Products are bucketed by a hash of their stock code,
    and a change reads only the buckets of the affected products.
    """

    def __init__(self, spark: SparkSession, folder: str):
        daily_schema = "stock_code string, invoice_date date, units_sold double"
        schema = f"{daily_schema}, {_feature_schema('double')}"
        bucket = F.pmod(F.hash("stock_code"), CODE_BUCKETS)
        self.rows = KeyedTable(spark, f"{folder}/features", schema, PRODUCT_DAY, bucket)
        self._units = AppendTable(spark, f"{folder}/daily_units", daily_schema, bucket)

    def apply(self, lines_df: DataFrame, change_id: int) -> None:
        """Ingest raw lines and recompute each affected product from its earliest changed date."""
        new_units_df = self._units.write(
            marts.daily_units(dated_sales(lines_df)), change_id
        )
        daily_df = new_units_df.withColumn("touched", F.lit(True))
        if self._units.changes(before=change_id):
            products_df = new_units_df.select("stock_code").distinct()
            existing_df = self._units.read(change_id, self._units.parts_of(products_df))
            daily_df = stack(daily_df, semi_join_keys(existing_df, products_df))
        # The rows are already daily totals, so the sum and the window share one shuffle by product.
        series_df = (
            daily_df.repartition("stock_code")
            .groupBy(*PRODUCT_DAY)
            .agg(
                F.sum("units_sold").alias("units_sold"),
                F.bool_or("touched").alias("touched"),
            )
            .withColumn("stale", F.bool_or("touched").over(by_date()))
        )
        self.rows.upsert(
            features.rows_with_full_lags(series_df).filter("stale"), change_id
        )


class NextDayTable:
    """Features for the next forecast of each series.

    Only the latest rows of each series are stored. Results are still exact because rows are never
    deleted, so a day that has left the lookback window cannot re-enter it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = KeyedTable(
            spark,
            f"{folder}/features",
            f"stock_code string, next_date date, {_feature_schema('bigint')}",
            ["stock_code"],
        )
        self._latest = KeyedTable(
            spark,
            f"{folder}/latest_days",
            "stock_code string, days array<struct<invoice_date: date, units_sold: bigint>>",
            ["stock_code"],
        )

    def apply(self, demand_df: DataFrame, change_id: int) -> None:
        """Ingest reported demand. Rows for an existing day are added to that day's total."""
        latest_df = latest_rows(aggregate_daily_demand(demand_df), LOOKBACK.reach)
        if self._latest.changes(before=change_id):
            new_df = materialize(latest_df)
            existing_df = self._latest.lookup(
                new_df.select("stock_code"), before=change_id
            )
            daily_df = existing_df.unionByName(new_df).select(
                "stock_code", F.inline("days")
            )
            latest_df = latest_rows(aggregate_daily_demand(daily_df), LOOKBACK.reach)
        self.rows.upsert(
            features.features_from_latest_rows(
                self._latest.upsert(latest_df, change_id)
            ),
            change_id,
        )
